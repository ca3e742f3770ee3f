"""Aligns the tokens that two tokenizers make of the same texts, and counts which ids go together.

Tokens of both kinds are byte ranges of one text. Every token points to the token that reaches farthest to the right
among those that overlap it; following the pointers by doubling leads all tokens between two common cut points to the
last one before the cut, which names their group. Any two tokens of one group are linked.

Both tokenizers cut before a single space inside a text, so no group crosses one. Each distinct word is therefore
encoded and aligned once per worker and texts are put together from words.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcheck.llm import files
from panelcheck.llm.hashing import join_ranges

#: How byte-level BPE files of this family cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space that both tokenizers cut at, and one that only one of them may cut at.
CUT, SPACED = re.compile(r"(?<=[^ ]) (?=\S)"), re.compile(r" \s")
#: The most id pairs whose counts every worker holds (16 bytes each); rarer pairs are looked up by a join.
HELD_PAIRS = 1 << 20
#: A worker forgets its words when they take about this many bytes.
CACHE_BYTES = 200 << 20
#: Characters of text handled at once.
BLOCK = 4 << 20

ADDED = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
_LINKED = ", ".join(f"{c}:long" for c in ADDED[:6])
_LINKED = f"struct<{_LINKED},groups_sha256:string,rare:array<long>,times:array<long>>"
_LOW = (1 << 32) - 1


def byte_alphabet() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary: printable ones stand for themselves, others follow from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group numbers, from 0, of two lists of tokens that cover the same bytes; given are the tokens' ends."""
    n = len(ends_a)
    over_a = n + np.searchsorted(ends_b, ends_a)
    over_b = np.searchsorted(ends_a, ends_b)
    last = ends_a[over_b] == ends_b
    to = np.concatenate([over_a, np.where(last, n + np.arange(len(ends_b)), over_b)])
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            break
        to = farther
    group = (np.cumsum(last) - 1)[to - n]
    return group[:n], group[n:]


class Words:
    """Aligned words of one worker, in flat arrays; ``index`` gives a word's place."""

    def __init__(self, byte_bpe: str, pieces: bytes, counts: tuple[np.ndarray, np.ndarray, np.ndarray] | None) -> None:
        alphabet = byte_alphabet()
        file = json.loads(byte_bpe)
        special = {t["content"] for t in file["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in t): i for t, i in file["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.size_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.size_a[list(ranks.values())] = [len(t) for t in ranks]
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.size_b = np.array([len(t) for t in self.bytes_b])
        self.counts = counts
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.groups: list[str] = []
        self.held = 0
        #: For each word: tokens of both kinds, groups, links, links with their id's best count, sum of counts, 1 if unlike.
        self.sums = np.zeros((0, 7), np.int64)
        self.starts = np.zeros(1, np.int64)
        self.pairs = self.times = np.zeros(0, np.int64)

    def places(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words of all texts, and how many words each text has."""
        if self.held > CACHE_BYTES:
            self.forget()
        split = [CUT.split(t) if t[:1] == " " or t[-1:] == " " or SPACED.search(t) else t.split(" ") for t in texts]
        new = set().union(*split) - self.index.keys()
        if new:
            self.add(list(new))
        sizes = np.array([len(words) for words in split])
        return np.fromiter(map(self.index.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum())), sizes

    def add(self, words: list[str]) -> None:
        ids_a = [self.a.encode_ordinary(" " + w) for w in words]
        ids_b = self.b.encode(words, num_threads=1) if words else []
        alike = [b"".join(map(self.bytes_b.__getitem__, ids)) == b" " + w.encode() for ids, w in zip(ids_b, words, strict=True)]
        n_a, n_b = (np.array([len(x) if ok else 0 for x, ok in zip(ids, alike, strict=True)]) for ids in (ids_a, ids_b))
        a, b = (np.array([i for x, ok in zip(ids, alike, strict=True) if ok for i in x], np.int64) for ids in (ids_a, ids_b))
        group_a, group_b = align(np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])) if len(a) else (a, b)
        word = np.repeat(np.arange(len(words)), n_b)
        n_groups = int(group_b[-1]) + 1 if len(b) else 0
        of_group = np.zeros(n_groups, np.int64)
        of_group[group_b] = word
        links = np.bincount(group_a, minlength=n_groups) * np.bincount(group_b, minlength=n_groups)

        pair, of_pair, times = self._pairs(a, b, group_a, group_b, of_group)
        total, best = np.zeros(len(pair), np.int64), np.zeros(len(pair), np.int64)
        if self.counts:
            known, count, highest = self.counts
            at = np.searchsorted(known, pair)
            found = known[at] == pair
            total[found] = count[at][found]
            best = found & (total == highest[pair // len(self.size_b)])

        def per_word(at: np.ndarray, values: np.ndarray) -> np.ndarray:
            out = np.zeros(len(words), np.int64)
            np.add.at(out, at, values)
            return out

        columns = [n_a, n_b, np.bincount(of_group, minlength=len(words)), per_word(of_group, links), per_word(of_pair, best * times), per_word(of_pair, total * times), 1 - np.array(alike, np.int64)]
        if self.counts:
            pair, of_pair, times = pair[~found], of_pair[~found], times[~found]
        named = self._named(a, b, group_a, group_b, n_a + n_b) if self.counts else [""] * len(words)
        self.index.update(zip(words, range(len(self.groups), len(self.groups) + len(words)), strict=True))
        self.groups += named
        self.sums = np.concatenate([self.sums, np.stack(columns, axis=1)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.bincount(of_pair, minlength=len(words)))])
        self.pairs, self.times = np.concatenate([self.pairs, pair]), np.concatenate([self.times, times])
        self.held += sum(map(len, named)) + sum(map(len, words)) + 16 * len(pair) + 300 * len(words)

    def pairs_of(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all pairs held for the words at ``at``, and how many each word has."""
        n = self.starts[at + 1] - self.starts[at]
        return join_ranges(self.starts[at], n), n

    def _pairs(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, of_group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct linked id pairs (a * size of b + b) of each word, the word, and the number of their links."""
        width = 1 << 32
        key_a, times_a = np.unique(group_a * width + a, return_counts=True)
        key_b, times_b = np.unique(group_b * width + b, return_counts=True)
        in_b = np.bincount(key_b // width, minlength=len(of_group))
        of_a = key_a // width
        left = np.repeat(np.arange(len(key_a)), in_b[of_a])
        right = join_ranges((np.cumsum(in_b) - in_b)[of_a], in_b[of_a])
        pair = key_a[left] % width * len(self.size_b) + key_b[right] % width
        key, at = np.unique(of_group[of_a[left]] << 32 | pair, return_inverse=True)
        times = np.zeros(len(key), np.int64)
        np.add.at(times, at, times_a[left] * times_b[right])
        return key & (width - 1), key >> 32, times

    def _named(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The groups of each word as text: ids of both kinds with a bar between, groups divided by semicolons."""
        group = np.concatenate([group_a * 2, group_b * 2 + 1])
        order = np.argsort(group, kind="stable")
        group = group[order]
        last = np.append(group[1:] != group[:-1], [True] * (len(group) > 0)).astype(np.int64)
        mark = np.where(last == 1, 1 + group % 2, 0)
        parts = [f"{i}{',|;'[m]}" for i, m in zip(np.concatenate([a, b])[order].tolist(), mark.tolist(), strict=True)]
        ends = np.cumsum(sizes).tolist()
        return ["".join(parts[start:end])[:-1] for start, end in zip([0, *ends], ends, strict=False)]


_worker: dict[str, Words] = {}


def _words(key: str, tables: Broadcast) -> Words:
    """This worker's words for the tables named ``key``."""
    if key not in _worker:
        _worker.clear()
        _worker[key] = Words(*tables.value)
    return _worker[key]


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Texts in order, about ``BLOCK`` characters at once; NULL becomes empty."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size > BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def _places(words: Words, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the words of all texts that have tokens, the text of each word, and which texts have tokens."""
    at, sizes = words.places(texts)
    text = np.repeat(np.arange(len(texts)), sizes)
    filled = np.array([bool(t) for t in texts])
    filled[text[words.sums[at, 6] > 0]] = False
    return at[filled[text]], text[filled[text]], filled


def _count_pairs(docs: DataFrame, tables: Broadcast, key: str) -> DataFrame:
    """``pair`` and ``n``: in how many texts each pair of ids is linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(key, tables)
        for batch in batches:
            for texts in _blocks(batch.column(0)):
                at, text, _ = _places(words, texts)
                used = distinct(text << 32 | at)
                pairs, n = words.pairs_of(used & _LOW)
                linked = distinct(np.repeat(used >> 32, n) << 32 | words.pairs[pairs])
                pair, times = np.unique(linked & _LOW, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(times.astype(np.int64))], ["pair", "n"])

    return docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _linked(tables: Broadcast, key: str) -> Callable[[str], Column]:
    """A column function: the figures of each text, and its pairs that the worker holds no count of."""

    @F.arrow_udf(_LINKED)
    def linked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _words(key, tables)
        for batch in batches:
            parts = []
            for texts in _blocks(batch):
                at, text, filled = _places(words, texts)
                sums = np.zeros((len(texts), 6), np.int64)
                np.add.at(sums, text, words.sums[at, :6])
                ends = np.searchsorted(text, np.arange(len(texts)), "right").tolist()
                named = map(words.groups.__getitem__, at.tolist())
                digests = [hashlib.sha256(";".join(islice(named, end - start)).encode()).hexdigest() if ok else "" for start, end, ok in zip([0, *ends], ends, filled, strict=False)]
                pairs, n = words.pairs_of(at)
                rare_ends = np.concatenate([[0], np.cumsum(np.bincount(np.repeat(text, n), minlength=len(texts)))]).astype(np.int32)
                lists = [pa.ListArray.from_arrays(rare_ends, pa.array(v[pairs])) for v in (words.pairs, words.times)]
                parts.append(pa.StructArray.from_arrays([*[pa.array(c) for c in sums.T.copy()], pa.array(digests, pa.string()), *lists], [*ADDED, "rare", "times"]))
            if parts:
                yield pa.concat_arrays(parts)

    return linked


def _held_counts(counts: DataFrame) -> DataFrame:
    """The pairs with the highest counts: all with at least some power of two, and no more than ``HELD_PAIRS``."""
    power = F.floor(F.log2("n"))
    least, total = 64, 0
    for size, pairs in sorted(counts.groupBy(power).agg(F.count("*")).collect(), reverse=True):
        total += pairs
        if total > HELD_PAIRS:
            break
        least = size
    return counts.filter(power >= least)


def link_tokens(docs: DataFrame, byte_bpe_file: str, pieces_file: str) -> DataFrame:
    """How the tokens of both tokenizers are linked in each text; keeps all columns of ``docs`` but ``text``.

    Adds ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens in one group), ``n_best`` (links whose id
    pair is linked in the most texts among all pairs of its first id; ties count), ``count_sum`` (over links: texts that
    link the pair) and ``groups_sha256`` (digest of all groups' ids). Columns of these names are replaced.

    A text is encoded with a space before it. Special tokens' strings are plain text. Missing and empty texts, and those
    that a tokenizer does not keep byte for byte, have no tokens: zeros and an empty digest. Repeated rows stay repeated,
    and each counts as a text.
    """
    spark = docs.sparkSession
    with open(byte_bpe_file, encoding="utf-8") as f, open(pieces_file, "rb") as g:
        files_read = f.read(), g.read()
    folder = files.run_folder(spark, "token-links")
    _count_pairs(docs, spark.sparkContext.broadcast((*files_read, None)), f"{folder}/counts").write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    size_b = sentencepiece.SentencePieceProcessor(model_proto=files_read[1]).vocab_size()
    first = F.floor(F.col("pair") / size_b)
    highest = np.zeros(1 << 20, np.int64)
    for a, n in counts.groupBy(first).agg(F.max("n")).collect():  # no more rows than the first tokenizer has ids
        highest[a] = n
    held = _held_counts(counts).orderBy("pair").toArrow()
    known = np.append(held["pair"].to_numpy(), 1 << 62), np.append(held["n"].to_numpy(), 0)
    linked = _linked(spark.sparkContext.broadcast((*files_read, (*known, highest))), folder)

    kept = [c for c in docs.columns if c not in ("text", *ADDED)]
    rows = docs.select(F.struct(F.lit(True).alias("row"), *kept).alias("doc"), linked("text").alias("made"), F.monotonically_increasing_id().alias("id"))
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rare = rows.select("id", F.explode(F.arrays_zip("made.rare", "made.times")).alias("link")).select("id", F.col("link.rare").alias("pair"), F.col("link.times").alias("times"))
    best = F.col("n") == F.max("n").over(Window.partitionBy(first))  # a window holds no more rows than the second tokenizer has ids
    looked_up = rare.join(counts.withColumn("best", best), "pair").groupBy("id")
    looked_up = looked_up.agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    more = {"n_best": F.coalesce("more_best", F.lit(0)), "count_sum": F.coalesce("more_sum", F.lit(0))}
    figures = [(F.col(f"made.{c}") + more[c] if c in more else F.col(f"made.{c}")).alias(c) for c in ADDED]
    return rows.join(looked_up, "id", "left").select(*[F.col("doc")[c].alias(c) for c in kept], *figures)
