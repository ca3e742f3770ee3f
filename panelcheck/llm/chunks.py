"""Fingerprints of documents from content-defined chunks.

A rolling gear hash decides where chunks end, so an insertion only changes the chunks around it. A fingerprint
is the set of chunk digests with their lengths.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcheck.llm.hashing import SpanHasher, text_bytes

#: Chunk sizes in bytes. Below NORMAL a boundary needs more zero bits than above it, which evens out the sizes.
SHORTEST, NORMAL, LONGEST = 32, 128, 512
STRICT, EASY = np.uint32(0xFF << 24), np.uint32(0x1F << 24)
_GEAR = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 32, 256, dtype=np.uint32)
CHUNKS = "array<struct<digest:long,length:int>>"


def gear_hash(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the last 32 bytes' gear values, each shifted left by its distance."""
    h = _GEAR[data]
    for k in (1, 2, 4, 8, 16):  # joins windows of k bytes into windows of 2k
        h[k:] = h[k:] + (h[:-k] << np.uint32(k)) if len(h) > k else h[k:]
    return h


def chunk_ends(data: np.ndarray) -> list[int]:
    h = gear_hash(data)
    strict = (np.flatnonzero((h & STRICT) == 0) + 1).tolist()
    easy = (np.flatnonzero((h & EASY) == 0) + 1).tolist()
    ends, start, n = [], 0, len(data)
    while start < n:
        end = min(start + LONGEST, n)
        i = bisect_left(strict, start + SHORTEST)
        j = bisect_left(easy, start + NORMAL)
        if i < len(strict) and strict[i] < start + NORMAL:
            end = strict[i]
        elif j < len(easy):
            end = min(end, easy[j])
        ends.append(end)
        start = end
    return ends


def chunk_set(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Digests and lengths of a text's distinct chunks, ordered by digest."""
    data = text_bytes(text)
    ends = np.array([0, *chunk_ends(data)])
    digests, first = np.unique(SpanHasher(data)(ends[:-1], ends[1:]).view(np.int64), return_index=True)
    return digests, np.diff(ends)[first].astype(np.int32)


def fingerprint(text: Column | str) -> Column:
    """A text's chunks as an array of (digest, length); NULL and empty texts have none."""

    @F.arrow_udf(CHUNKS)
    def chunked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [chunk_set(t) for t in batch.to_pylist()]
            digests = np.concatenate([np.zeros(0, np.int64), *[d for d, _ in found]])
            lengths = np.concatenate([np.zeros(0, np.int32), *[n for _, n in found]])
            ends = np.cumsum([0, *[len(d) for d, _ in found]]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(digests), pa.array(lengths)], ["digest", "length"]))

    return chunked(text)


def containment(a: Column, b: Column) -> Column:
    """The share of fingerprint ``a``, by length, whose chunks ``b`` has too; two empty ones give 1, one gives 0."""

    def total(chunks: Column) -> Column:
        return F.aggregate(chunks, F.lit(0).cast("long"), lambda n, c: n + c["length"])

    both = F.size(a) + F.size(b) == 0
    return F.when(both, 1.0).when(F.size(a) == 0, 0.0).otherwise(total(F.array_intersect(a, b)) / total(a))


def fingerprint_text(chunks: Column) -> Column:
    """``digest:length`` of each chunk in hexadecimal, joined by commas."""
    return F.array_join(F.transform(chunks, lambda c: F.concat_ws(":", F.hex(c["digest"]), F.hex(c["length"]))), ",")
