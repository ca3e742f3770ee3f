"""Minimal acyclic transducer from words to token ids, stored in one file that workers memory-map.

The automaton shares prefixes and suffixes. Each arc carries the number of words that sort before the ones
behind it, so the sum along a path is the word's number, which points to its ids.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np


def build(words: dict[bytes, Sequence[int]]) -> dict[str, np.ndarray]:
    """Compiles a dictionary into arrays; sorted words are added one by one and finished suffixes shared."""
    ordered = sorted(words)
    arcs: list[dict[int, int]] = [{}]
    final = [False]
    known: dict[tuple, int] = {}
    path = [0]

    def share(keep: int, last: bytes) -> None:
        """Replaces the states behind the first ``keep`` bytes of the last word by equal known ones."""
        while len(path) > keep + 1:
            state = path.pop()
            same = known.setdefault((final[state], *arcs[state].items()), state)
            arcs[path[-1]][last[len(path) - 1]] = same

    last = b""
    for word in ordered:
        common = 0
        while common < min(len(word), len(last)) and word[common] == last[common]:
            common += 1
        share(common, last)
        for byte in word[common:]:
            arcs.append({})
            final.append(False)
            arcs[path[-1]][byte] = len(arcs) - 1
            path.append(len(arcs) - 1)
        final[path[-1]] = True
        last = word
    share(0, last)

    size: dict[int, int] = {}  # words behind each state that the first one reaches
    stack = [0]
    while stack:
        state = stack[-1]
        waiting = [t for t in arcs[state].values() if t not in size]
        if waiting:
            stack.extend(waiting)
        else:
            size[state] = final[state] + sum(size[t] for t in arcs[state].values())
            stack.pop()
    rows = []
    for state in size:
        before = int(final[state])
        for byte, target in sorted(arcs[state].items()):
            rows.append((state * 256 + byte, target, before))
            before += size[target]
    rows.sort()
    table = np.array(rows, np.int64).reshape(-1, 3)
    ids = [words[w] for w in ordered]
    return {
        "arc_keys": np.append(table[:, 0], np.iinfo(np.int64).max),
        "arc_targets": np.append(table[:, 1], 0),
        "arc_before": np.append(table[:, 2], 0),
        "final": np.array(final),
        "id_ends": np.cumsum([0, *map(len, ids)]),
        "ids": np.array([i for x in ids for i in x], np.int32),
    }


def look_up(tables: dict[str, np.ndarray], words: list[bytes]) -> np.ndarray:
    """The number of each word, or -1: all words walk the automaton together, one byte a step."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(words), np.uint8)
    starts = np.cumsum(lengths) - lengths
    state, number = np.zeros((2, len(words)), np.int64)
    active = np.flatnonzero(lengths > 0)
    step = 0
    number[lengths == 0] = -1
    while len(active):
        keys = state[active] * 256 + data[starts[active] + step]
        at = np.searchsorted(tables["arc_keys"], keys)
        known = tables["arc_keys"][at] == keys
        number[active[~known]] = -1
        active, at = active[known], at[known]
        state[active] = tables["arc_targets"][at]
        number[active] += tables["arc_before"][at]
        step += 1
        ended = lengths[active] == step
        done = active[ended]
        number[done[~tables["final"][state[done]]]] = -1
        active = active[~ended]
    return number


def save(tables: dict[str, np.ndarray]) -> bytes:
    """One block of bytes: a line that describes the arrays, then their contents."""
    head, body = {}, []
    offset = 0
    for name, a in tables.items():
        a = np.ascontiguousarray(a)
        head[name] = [a.dtype.str, len(a), offset]
        padded = a.tobytes() + b"\0" * (-a.nbytes % 8)
        offset += len(padded)
        body.append(padded)
    line = json.dumps(head).encode()
    return line + b" " * (-(len(line) + 1) % 8) + b"\n" + b"".join(body)


def memory_map(path: str) -> dict[str, np.ndarray]:
    """The arrays of a saved file, read from disk only where they are used and shared by all processes."""
    with open(path, "rb") as f:
        line = f.readline()
    data = np.asarray(np.memmap(path, np.uint8, "r"))
    out = {}
    for name, (kind, n, offset) in json.loads(line).items():
        start = len(line) + offset
        out[name] = data[start : start + n * np.dtype(kind).itemsize].view(kind)
    return out
