"""Finds passages of benchmark items in documents.

Windows as long as an item are compared by SimHash; a multi-index over blocks of the fingerprint finds every item
within the radius, and the exact weighted similarity of the word shingles decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

from panelcheck.llm import files
from panelcheck.llm.hashing import PUNCTUATION, mix, shingles, text_bytes, word_hashes

#: A fingerprint has BLOCKS parts of 16 bits. If two differ in at most RADIUS bits, some part differs in at most NEAR:
#: were all parts further apart, the difference would be at least BLOCKS * (NEAR + 1) = RADIUS + 1. Texts with a
#: similarity of 0.8 differ in about 38 bits, and in more than RADIUS less than once in 10,000 times.
BLOCKS, NEAR = 16, 3
RADIUS = BLOCKS * (NEAR + 1) - 1
#: Items in one index, which takes about 45 kB each.
ITEMS = 1000
MATCH = StructType().add("item_id", LongType()).add("similarity", DoubleType()).add("word", IntegerType())
_FLIPS = np.array([sum(1 << b for b in bits) for n in range(NEAR + 1) for bits in combinations(range(16), n)], np.uint16)
_SEEDS = np.arange(1, BLOCKS // 4 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def simhash(grams: np.ndarray) -> np.ndarray:
    """BLOCKS numbers of 16 bits; each bit is the majority of the shingles' bits, repeats counted."""
    bits = np.unpackbits(mix(grams[:, None] + _SEEDS).view(np.uint8), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(grams)).view(np.uint16)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity; a shingle weighs as often as it occurs."""
    both = np.unique(np.concatenate([a, b]), return_inverse=True)[1]
    x, y = np.bincount(both[: len(a)], minlength=both.max() + 1), np.bincount(both[len(a) :], minlength=both.max() + 1)
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def _is_in(grams: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, grams), len(known) - 1)] == grams


def _words(text: str | None) -> np.ndarray:
    """Words without case and punctuation."""
    return word_hashes(text_bytes((text or "").lower()), PUNCTUATION)


@dataclass
class ItemIndex:
    """Shingles of some benchmark items and, for each part of a fingerprint, the items near each value."""

    ids: list[int]
    grams: list[np.ndarray]
    prints: np.ndarray
    starts: np.ndarray
    near: np.ndarray
    known: dict[int, np.ndarray]  # by words a shingle: the shingles of all items
    windows: dict[int, dict[int, np.ndarray]]  # by words a shingle and by length: the shingles of items of that length

    @classmethod
    def build(cls, items: list[tuple[int, str]], size: int) -> "ItemIndex":
        ids, grams = [], []
        windows: dict[int, dict[int, list[np.ndarray]]] = defaultdict(lambda: defaultdict(list))
        for item, text in items:
            words = _words(text)
            if len(words):
                ids.append(item)
                grams.append(shingles(words, size))
                windows[min(size, len(words))][len(grams[-1])].append(grams[-1])
        prints = np.array([simhash(g) for g in grams], np.uint16).reshape(-1, BLOCKS)
        slots = (np.arange(BLOCKS)[None, :, None] << 16) | (prints[:, :, None] ^ _FLIPS)
        order = np.argsort(slots, axis=None, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(slots.ravel(), minlength=BLOCKS << 16))])
        near = (order // (BLOCKS * len(_FLIPS))).astype(np.int32)
        by_length = {k: {n: np.unique(np.concatenate(g)) for n, g in v.items()} for k, v in windows.items()}
        return cls(ids, grams, prints, starts, near, {k: np.unique(np.concatenate([*v.values()])) for k, v in by_length.items()}, by_length)

    def close(self, found: np.ndarray) -> np.ndarray:
        """Every item whose fingerprint is within RADIUS of the given one."""
        slots = (np.arange(BLOCKS) << 16) | found
        marked = np.zeros(len(self.ids), bool)
        marked[np.concatenate([self.near[a:b] for a, b in zip(self.starts[slots].tolist(), self.starts[slots + 1].tolist(), strict=True)])] = True
        listed = np.flatnonzero(marked)
        return listed[np.bitwise_count(self.prints[listed] ^ found).sum(axis=1) <= RADIUS]

    def matches(self, text: str | None, least: float) -> list[tuple[int, float, int]]:
        """Items with a similar window, each as its id and its best window's similarity and first word."""
        words = _words(text)
        best: dict[int, tuple[float, int]] = {}
        for size, lengths in self.windows.items():
            grams = shingles(words, size) if len(words) >= size else words[:0]
            if not _is_in(grams, self.known[size]).any():
                continue
            for n, known in lengths.items():
                width = min(n, len(grams))
                shared = np.concatenate([[0], np.cumsum(_is_in(grams, known))])
                # a similar window shares at least this many shingles with its item
                need = least * (n + width) / (1 + least) - 1e-9
                seen: set[bytes] = set()
                for start in np.flatnonzero(shared[width:] - shared[:-width] >= need).tolist():
                    window = grams[start : start + width]
                    if (content := window.tobytes()) in seen:
                        continue
                    seen.add(content)
                    for i in self.close(simhash(window)).tolist():
                        value = similarity(self.grams[i], window)
                        if value >= least and value > best.get(i, (0.0, 0))[0]:
                            best[i] = (value, start)
        return [(self.ids[i], v, w) for i, (v, w) in sorted(best.items())]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, size: int = 5) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) that each text of ``docs`` holds a passage of.

    Returns a row for each match: the other columns of ``docs``, then item_id, similarity and word (the passage's
    first). NULL and empty texts match nothing, as do items without words.

    The items are the query set: they are read in blocks of ITEMS. Each block's index goes to all workers, and its
    matches are written to the shared folder before the next one is made, so a worker holds one index at a time.
    """
    spark = docs.sparkSession
    others = docs.drop("text")
    kind = StructType([*others.schema, *MATCH])
    docs = docs.select("text", *others.columns)
    rows = ((r.item_id, r.text) for r in benchmark.select("item_id", "text").orderBy("item_id", "text").toLocalIterator())
    folder = files.run_folder(spark, "matches")
    written: list[str] = []
    while block := list(islice(rows, ITEMS)):
        written.append(f"{folder}/{len(written)}")
        shared = spark.sparkContext.broadcast(ItemIndex.build(block, size))
        docs.mapInArrow(_matcher(shared, least), kind).write.parquet(written[-1])
        shared.destroy()
    return spark.read.schema(kind).parquet(*written) if written else spark.createDataFrame([], kind)


def _matcher(shared: Broadcast, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *m) for row, text in enumerate(batch.column(0).to_pylist()) for m in shared.value.matches(text, least)]
            row, item, value, word = zip(*found, strict=True) if found else ([], [], [], [])
            own = batch.drop_columns("text").take(pa.array(row, pa.int64()))
            columns = [*own.columns, pa.array(item, pa.int64()), pa.array(value, pa.float64()), pa.array(word, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, [*own.schema.names, *MATCH.names])

    return match
