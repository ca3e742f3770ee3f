"""64-bit hashes of byte spans, words and word shingles, computed with numpy over one text at a time.

Equal content always gets equal hashes, on every machine and in every run, so the hashes can be
shuffled and joined. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240501)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every ASCII byte that is neither a letter nor a digit; bytes of longer characters belong to words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1); the longest table so far is kept."""
    if len(_powers[base]) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


class SpanHasher:
    """Hashes any spans of one byte array in constant time each, after one pass over it."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = _power(_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * shift[starts])


def word_spans(data: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that are not separators."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> np.ndarray:
    return SpanHasher(data)(*word_spans(data, separators))


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """A hash for each run of ``size`` words, in order; fewer words make one shingle, none make none."""
    take = min(size, len(words))
    if not take:
        return np.zeros(0, np.uint64)
    out = np.full(len(words) - take + 1, take, np.uint64)
    for k in range(take):
        out = out * np.uint64(_BASE) + words[k : len(words) - take + 1 + k]
    return mix(out)


def join_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... for each range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
