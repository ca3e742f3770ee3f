"""Byte-level BPE: frequent words come from a memory-mapped transducer, all others are merged exactly.

Token ids equal those of the tokenizer file's own library; decoding gives the text back.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcheck.llm import files, lexicon
from panelcheck.llm.hashing import join_ranges

#: The pieces that merges never cross, as the tokenizer file's byte-level splitter defines them.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACE = "\t-\r \x85\xa0  -     　"
#: Words with their leading blank, and runs of white space; each is a whole number of pieces.
WORDS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?=[{_SPACE}][^{_SPACE}])|[{_SPACE}]+")
#: A blank between two words, where a text can be cut without changing its pieces.
GAP = re.compile(rf"(?<=[^{_SPACE}]) (?=[^{_SPACE}])")
#: Words kept in a worker's memory before it starts afresh, and new words merged at a time.
CACHE_WORDS, NEW_WORDS = 600_000, 20_000
#: Token ids decoded at a time.
DECODED = 1 << 18
#: Stands for the rank of a pair that no merge joins.
NEVER = 1 << 40


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Merges:
    """Vocabulary and merge order of a tokenizer file."""

    def __init__(self, token_ends: np.ndarray, token_bytes: np.ndarray, merges: np.ndarray, special: list[str]) -> None:
        self.token_ends, self.token_bytes, self.merges, self.special = token_ends, token_bytes, merges, special
        ends, data = token_ends.tolist(), token_bytes.tobytes()
        self.ids = {data[a:b]: i for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)) if b > a}
        self.single = np.array([self.ids.get(bytes([b]), -1) for b in range(256)])
        left, right, self.joined = merges.reshape(-1, 3).T
        pairs = left << 20 | right
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]

    @classmethod
    def read(cls, text: str) -> "Merges":
        spec = json.loads(text)
        letters = _byte_letters()
        vocab = {t: bytes(letters[c] for c in t) for t in spec["model"]["vocab"]}
        ids = {spec["model"]["vocab"][t]: b for t, b in vocab.items()}
        special = {t["id"]: t["content"] for t in spec["added_tokens"]}
        ids |= {i: t.encode() for i, t in special.items()}
        tokens = [ids.get(i, b"") for i in range(max(ids) + 1)]
        number = spec["model"]["vocab"]
        pairs = [p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"]]
        merges = np.array([(number[a], number[b], number[a + b]) for a, b in pairs], np.int64)
        return cls(np.cumsum([0, *map(len, tokens)]), np.frombuffer(b"".join(tokens), np.uint8), merges.ravel(), list(special.values()))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the merge order, or NEVER."""
        pair = left << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.order[at], NEVER)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces and how many each has.

        Each round joins, in every piece at once, the leftmost pair that comes first in the merge order.
        """
        owner = np.repeat(np.arange(len(pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces)))
        token = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        rank = np.full(len(token), NEVER)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inner] = self.rank(token[inner], token[inner + 1])
        done = []
        while len(token):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(rank, first)
            sizes = np.diff(first, append=len(owner))
            ended = np.repeat(best == NEVER, sizes)
            done.append((owner[ended], token[ended]))
            at = np.flatnonzero((rank == np.repeat(best, sizes)) & ~ended)
            at = at[np.diff(owner[at], prepend=-1) != 0]
            token[at] = self.joined[rank[at]]
            keep = ~ended
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            owner, token, rank = owner[keep], token[keep], rank[keep]
            for i in (at, at[(at > 0)] - 1):  # only pairs with the new token have changed
                inside = np.zeros(len(i), bool)
                inside[i + 1 < len(owner)] = True
                j = np.minimum(i + 1, max(len(owner) - 1, 0))
                inside &= owner[i] == owner[j]
                rank[i] = np.where(inside, self.rank(token[i], token[j]), NEVER)
        owner = np.concatenate([np.zeros(0, np.int64), *[o for o, _ in done]])
        order = np.argsort(owner, kind="stable")
        tokens = np.concatenate([np.zeros(0, np.int64), *[t for _, t in done]])
        return tokens[order], np.bincount(owner, minlength=len(pieces))

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words and how many each has; special tokens are for the caller."""
        pieces: list[str] = []
        ends = [0]
        for w in texts:
            if w.isalpha() or (w[:1] == " " and w[1:].isalpha()):
                pieces.append(w)
            else:
                pieces += PIECES.findall(w)
            ends.append(len(pieces))
        tokens, sizes = self.merge([p.encode("utf-8", "surrogatepass") for p in pieces])
        return tokens, np.diff(np.concatenate([[0], np.cumsum(sizes)])[ends])


def passages(text: str, most: int = 1 << 20) -> Iterator[str]:
    """A text cut between words into passages of about ``most`` characters; special tokens must not hold blanks."""
    start = 0
    while len(text) - start > most and (gap := GAP.search(text, start + most)):
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]


def blocks(parts: Iterable[str], most: int = 1 << 20) -> Iterator[list[str]]:
    """Passages in blocks of about ``most`` characters, so that long texts and full batches need no more memory."""
    block, size = [], 0
    for part in parts:
        block.append(part)
        size += len(part)
        if size >= most:
            yield block
            block, size = [], 0
    yield block


def split_words(text: str, special: "re.Pattern | None") -> list[str]:
    """The words of a text; special tokens are words of their own."""
    if special is None or not special.search(text):
        return WORDS.findall(text)
    parts = special.split(text)
    return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else WORDS.findall(part))]


def _special(tokens: list[str]) -> "re.Pattern | None":
    return re.compile(f"({'|'.join(map(re.escape, sorted(tokens, key=len, reverse=True)))})") if tokens else None


class Codec:
    """Encodes and decodes in a worker; what it looked up stays in memory up to CACHE_WORDS words."""

    def __init__(self, tables: dict[str, np.ndarray]) -> None:
        self.tables = tables
        special = tables["special"].tobytes().decode().split("\0")
        self.merges = Merges(tables["token_ends"], tables["token_bytes"], tables["merges"], [t for t in special if t])
        self.pattern = _special(self.merges.special)
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.starts, self.lengths = np.zeros((2, 0), np.int64)
        self.ids = np.zeros(0, np.int32)
        own = [self.merges.ids[t.encode()] for t in self.merges.special]
        self.add(self.merges.special, np.array(own, np.int32), np.ones(len(own), np.int64))

    def learn(self, words: list[str]) -> None:
        """Looks new words up in the transducer and merges those that it lacks."""
        found = lexicon.look_up(self.tables, [w.encode("utf-8", "surrogatepass") for w in words])
        known = found[found >= 0]
        start, end = self.tables["id_ends"][known], self.tables["id_ends"][known + 1]
        words = [words[i] for i in np.argsort(found < 0, kind="stable").tolist()]
        merged, sizes = self.merges.words(words[len(known) :])
        self.add(words, np.concatenate([self.tables["ids"][join_ranges(start, end - start)], merged]), np.concatenate([end - start, sizes]))

    def add(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts and how many each has; NULL counts as empty."""
        parts: list[int] = []

        def cut() -> Iterator[str]:
            for text in texts:
                parts.append(0)
                for part in passages(text or ""):
                    parts[-1] += 1
                    yield part

        ids = [x for block in blocks(cut()) for x in self.encode_block(block)]
        ends = np.cumsum([0, *map(len, ids)])[np.cumsum([0, *parts])]
        return np.concatenate([np.zeros(0, np.int32), *ids]), np.diff(ends)

    def encode_block(self, texts: list[str]) -> Iterator[np.ndarray]:
        split = [split_words(t, self.pattern) for t in texts]
        if len(self.number) > CACHE_WORDS:
            self.clear()
        new = set().union(*split).difference(self.number)
        for part in batched(new, NEW_WORDS):
            self.learn(list(part))
        for words in split:
            at = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
            yield self.ids[join_ranges(self.starts[at], self.lengths[at])]

    def decode(self, ids: np.ndarray) -> str:
        ends = self.merges.token_ends
        ids = ids[(ids >= 0) & (ids < len(ends) - 1)]
        parts = (ids[i : i + DECODED] for i in range(0, len(ids), DECODED))
        data = b"".join(self.merges.token_bytes[join_ranges(ends[p], ends[p + 1] - ends[p])].tobytes() for p in parts)
        return data.decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _codec(path: str) -> Codec:
    return Codec(lexicon.memory_map(path))


def frequent_words(df: DataFrame, text: str, min_share: float, special: list[str]) -> DataFrame:
    """Words that make up at least ``min_share`` of all words, so at most ``1 / min_share`` rows.

    Such a word has that share in some block of text too, so rarer ones leave each block's counts early.
    """
    pattern = _special(special)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks((p for t in batch.column(0) for p in passages(t.as_py() or "")), 1 << 22):
                n: Counter = Counter()
                for t in block:
                    n.update(split_words(t, pattern))
                total = sum(n.values())
                kept = [(w, k) for w, k in n.items() if k >= max(2, min_share * total)]
                words, counts = [w for w, _ in kept], [k for _, k in kept]
                yield pa.RecordBatch.from_arrays([pa.array([None, *words], pa.string()), pa.array([total, *counts], pa.int64())], ["word", "n"])

    counted = df.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total = F.max(F.when(F.isnull("word"), F.col("n")))
    rows = counted.persist()
    least = (rows.agg(total).first()[0] or 0) * min_share
    return rows.filter(F.isnotnull("word") & (F.col("n") >= least))


class BpeTokenizer:
    """Spark columns for encoding and decoding with one tokenizer file and one lexicon."""

    def __init__(self, spark: SparkSession, tokenizer_file: str, frequent: list[str]) -> None:
        with open(tokenizer_file, encoding="utf-8") as f:
            merges = Merges.read(f.read())
        frequent = [w for w in frequent if w not in merges.special]
        ids, sizes = merges.words(frequent)
        words = dict(zip([w.encode("utf-8", "surrogatepass") for w in frequent], np.split(ids, np.cumsum(sizes)[:-1]) if frequent else [], strict=True))
        special = np.frombuffer("\0".join(merges.special).encode(), np.uint8)
        tables = lexicon.build(words) | {"token_ends": merges.token_ends, "token_bytes": merges.token_bytes, "merges": merges.merges, "special": special}
        self._file = files.share(spark, f"lexicon-{uuid.uuid4().hex}.bin", lexicon.save(tables))

    def encode(self, text: Column | str) -> Column:
        """Token ids as ``array<int>``; NULL and empty texts have none."""
        name = self._file

        @F.arrow_udf("array<int>")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(SparkFiles.get(name))
            for batch in batches:
                ids, sizes = codec.encode(x.as_py() for x in batch)
                yield pa.ListArray.from_arrays(np.cumsum([0, *sizes]).astype(np.int32), ids)

        return encoded(text)

    def round_trip(self, text: Column | str) -> Column:
        """Token ids and the text decoded from them, as ``struct<ids:array<int>,decoded:string>``, in one worker."""
        name = self._file

        @F.arrow_udf("struct<ids:array<int>,decoded:string>")
        def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(SparkFiles.get(name))
            for batch in batches:
                ids, sizes = codec.encode(x.as_py() for x in batch)
                ends = np.cumsum([0, *sizes]).astype(np.int32)
                decoded = pa.array((codec.decode(ids[a:b]) for a, b in zip(ends, ends[1:], strict=False)), pa.string())
                yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, ids), decoded], ["ids", "decoded"])

        return coded(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of token ids, special tokens included; unknown ids are left out, NULL gives an empty text."""
        name = self._file

        @F.arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(SparkFiles.get(name))
            for batch in batches:
                yield pa.array([codec.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else "" for x in batch], pa.string())

        return decoded(ids)


def fit_tokenizer(df: DataFrame, tokenizer_file: str, text: str = "text", min_share: float = 5e-6) -> BpeTokenizer:
    """A tokenizer whose lexicon holds the frequent words of all texts of ``df``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        special = [t["content"] for t in json.load(f)["added_tokens"]]
    rows = frequent_words(df, text, min_share, special)
    return BpeTokenizer(df.sparkSession, tokenizer_file, [r.word for r in rows.select("word").collect()])
