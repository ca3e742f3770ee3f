"""Removes long strings that occur more than once anywhere in a corpus.

Every window of WINDOW bytes has an anchor: the smallest hash of the shorter strings in it. Equal windows have
equal anchors, so only stretches whose anchor occurs again are compared. They are dealt into shards of about
SHARD_BYTES. Each shard gets a suffix array by Larsson-Sadakane refinement; Kasai's common prefixes then tell which
neighbours share a whole window.

An anchor with more stretches than one shard holds is dealt over several. Each of them orders its different windows
by hash, cuts the order by binary search at points that all shards share, and equal cuts are merged. A window goes
into the merge once for each shard, however often it occurs there.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcheck.llm import files
from panelcheck.llm.bit_filter import bit_filter, maybe_in
from panelcheck.llm.hashing import SpanHasher, join_ranges, text_bytes

WINDOW, GRAM = 200, 50
#: Bytes whose suffixes are sorted together; longer stretches are cut into overlapping pieces.
SHARD_BYTES = 1_000_000
#: Neighbouring suffixes whose common prefixes one lane of the comparison finds.
LANE = 512
_STRETCHES = "anchor long, content long, text_id long, start int, end int, inner boolean"
_MATCHES = "text_id long, start int, end int, anchor long, cut long, windows binary"
_WINDOWS = np.dtype([("hash", "<u8"), ("text_id", "<i8"), ("start", "<i4")])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[: n - width + 1], from_left[width - 1 : n])


def stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor, content hash, first byte, end of the last window, anchor there twice?"""
    n = len(data)
    if n < WINDOW:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none > 0
    hasher = SpanHasher(data)
    at = np.arange(n - GRAM + 1)
    grams = hasher(at, at + GRAM)
    anchors = sliding_least(grams, WINDOW - GRAM + 1)
    start = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    end = np.append(start[1:], len(anchors)) - 1 + WINDOW
    count = end - start - GRAM + 1
    hits = np.add.reduceat(grams[join_ranges(start, count)] == np.repeat(anchors[start], count), np.cumsum(count) - count, dtype=np.int64)
    return anchors[start].view(np.int64), hasher(start, end).view(np.int64), start, end, hits > 1


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task reports a text that it meets again once more, and further copies not at all."""
    seen: dict[int, int] = {}
    for batch in batches:
        for start in range(0, len(batch), 500):
            found, ids = [], []
            for own, text in zip(*(c.slice(start, 500).to_pylist() for c in batch.columns), strict=True):
                seen[own] = seen.get(own, 0) + 1
                if seen[own] <= 2:
                    found.append(stretches(text_bytes(text)))
                    ids.append(own)
            if len(seen) > 1_000_000:
                seen.clear()
            if found:
                anchor, content, first, end, inner = (np.concatenate(c) for c in zip(*found, strict=True))
                own = np.repeat(np.array(ids, np.int64), [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(content), pa.array(own), pa.array(first.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(inner)], ["anchor", "content", "text_id", "start", "end", "inner"])


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Every position in the order of the text from there on, by Larsson-Sadakane refinement.

    Ranks by 8 bytes are doubled until all differ. Each step only sorts the suffixes that still share their rank.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k : k + n]
    order = np.argsort(key)
    key = key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    rank = np.empty(n, np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n, dtype=np.int32), 0))
    open_, shift = order[~new | ~np.append(new[1:], True)], 8
    while len(open_):
        open_ = _refine(rank, open_, shift)
        shift *= 2
    order[rank] = np.arange(n)
    return order


def _refine(rank: np.ndarray, open_: np.ndarray, shift: int) -> np.ndarray:
    """Splits each group of equal ranks by the rank ``shift`` bytes further on; returns what still shares a rank."""
    n = len(rank)
    next_ = np.where(open_ + shift < n, rank[np.minimum(open_ + shift, n - 1)] + 1, 0)
    pair = rank[open_] * np.int64(n + 1) + next_
    order = np.argsort(pair)
    pair, at = pair[order], open_[order]
    group, place = rank[at], np.arange(len(at))
    new_pair = np.concatenate([[True], pair[1:] != pair[:-1]])
    group_start = np.maximum.accumulate(np.where(np.concatenate([[True], group[1:] != group[:-1]]), place, 0))
    rank[at] = group + np.maximum.accumulate(np.where(new_pair, place, 0)) - group_start
    return at[~new_pair | ~np.append(new_pair[1:], True)]


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in a suffix array, the bytes shared with the suffix before it, counted up to WINDOW.

    By Kasai's rule the next position of the text shares at most one byte less. Lanes of LANE positions advance
    together.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(WINDOW + 1, np.uint8)])
    before = np.zeros(n, np.int64)
    before[order[1:]] = order[:-1]
    limit = np.minimum(n - np.maximum(np.arange(n), before), WINDOW)
    limit[order[0]] = 0
    shared = np.zeros(n, np.int16)
    at = np.arange(0, n, LANE)
    stop, same = np.minimum(at + LANE, n), np.zeros(len(at), np.int64)
    while len(at):
        grows = (same < limit[at]) & (padded[at + same] == padded[before[at] + same])
        shared[at] = same
        same = np.where(grows, same + 1, np.maximum(same - 1, 0))
        at = at + ~grows
        if (at == stop).any():
            left = at < stop
            at, stop, same = at[left], stop[left], same[left]
    return shared[order]


def equal_windows(parts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Part, start and label of every window in the parts; equal windows have equal labels."""
    size = np.array([len(p) for p in parts])
    data = np.frombuffer(b"".join(parts), np.uint8)
    count = size - WINDOW + 1
    owner, start = np.repeat(np.arange(len(parts)), count), join_ranges(np.zeros(len(parts), np.int64), count)
    order = suffix_array(data)
    label = np.empty(len(data), np.int64)
    label[order] = np.cumsum(common_prefixes(data, order) < WINDOW)
    return owner, start, label[(np.cumsum(size) - size)[owner] + start]


def _runs(owner: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """Owner, start and end of the bytes that runs of neighbouring windows cover."""
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 1) | (np.diff(owner) != 0)
    return owner[new], start[new], start[np.append(new[1:], True)[: len(start)]] + WINDOW


def _matches(text_id: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    none = [pa.nulls(len(start), kind) for kind in (pa.int64(), pa.int64(), pa.binary())]
    columns = [pa.array(text_id, pa.int64()), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), *none]
    return pa.RecordBatch.from_arrays(columns, ["text_id", "start", "end", "anchor", "cut", "windows"])


def _shard_matches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    """What repeats within a shard, and the ordered windows of each anchor that other shards hold too."""
    anchor, shards, text_id, first = (np.array(c, np.int64) for c in list(zip(*rows, strict=True))[:4])
    parts = [r[4] for r in rows]
    owner, start, label = equal_windows(parts)
    twice = np.bincount(label)[label] > 1
    part, low, high = _runs(owner[twice], start[twice])
    yield _matches(text_id[part], first[part] + low, first[part] + high)
    for own in np.unique(anchor[shards > 1]):
        mine = np.flatnonzero(anchor[owner] == own)
        mine = mine[np.unique(label[mine], return_index=True)[1]]
        size = np.array([len(p) for p in parts])
        at = (np.cumsum(size) - size)[owner[mine]] + start[mine]
        windows = np.empty(len(mine), _WINDOWS)
        windows["hash"] = SpanHasher(np.frombuffer(b"".join(parts), np.uint8))(at, at + WINDOW)
        windows["text_id"], windows["start"] = text_id[owner[mine]], first[owner[mine]] + start[mine]
        windows = windows[np.argsort(windows["hash"])]
        cuts = int(shards[anchor == own][0])
        points = np.array([(k << 64) // cuts for k in range(1, cuts)], np.uint64)
        blocks = np.split(windows, np.searchsorted(windows["hash"], points))
        kept = [(k, b.tobytes()) for k, b in enumerate(blocks) if len(b)]
        none = [pa.nulls(len(kept), kind) for kind in (pa.int64(), pa.int32(), pa.int32())]
        columns = [*none, pa.array(np.full(len(kept), own)), pa.array([k for k, _ in kept], pa.int64()), pa.array([b for _, b in kept], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["text_id", "start", "end", "anchor", "cut", "windows"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by anchor and shard number; small neighbouring groups are compared together."""
    rows: list[tuple] = []
    size, last = 0, None
    for batch in batches:
        for anchor, shard, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (anchor, shard) != last and size + len(row[-1]) > SHARD_BYTES // 2:
                yield from _shard_matches(rows)
                rows, size = [], 0
            last = anchor, shard
            rows.append((anchor, *row))
            size += len(row[-1])
    if rows:
        yield from _shard_matches(rows)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that several shards hold; rows come sorted by anchor and cut."""
    blocks: list[bytes] = []
    last = None

    def equal() -> pa.RecordBatch:
        windows = np.frombuffer(b"".join(blocks), _WINDOWS)
        windows = windows[np.argsort(windows["hash"], kind="stable")]
        same = windows["hash"][1:] == windows["hash"][:-1]
        windows = windows[np.append(same, False) | np.append(False, same)] if len(windows) else windows
        return _matches(windows["text_id"], windows["start"], windows["start"] + WINDOW)

    for batch in batches:
        for anchor, cut, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (anchor, cut) != last:
                yield equal()
                blocks, last = [], (anchor, cut)
            blocks.append(block)
    yield equal()


def _joined(ranges: DataFrame) -> DataFrame:
    """Ranges of one length that start at neighbouring bytes become one, so that no text has a range for every byte."""
    near = ["text_id", F.shiftright("start", 12).alias("block"), (F.col("end") - F.col("start")).alias("length")]
    ranges = ranges.select(*near, "start", "end")
    place = F.dense_rank().over(Window.partitionBy("text_id", "block", "length").orderBy("start"))
    runs = ranges.withColumn("run", F.col("start") - place).groupBy("text_id", "block", "length", "run")
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).select("text_id", "start", "end")


def cut_ranges(data: np.ndarray, ranges: list[dict]) -> tuple[bytes, int, int]:
    """What is left without the ranges, the bytes removed, and the number of removed runs."""
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, [r["start"] for r in ranges], 1)
    np.add.at(change, [r["end"] for r in ranges], -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    return data[~gone].tobytes(), int(np.count_nonzero(gone)), runs


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, ranges in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = text_bytes(text)
            kept, removed, runs = cut_ranges(data, ranges or [])
            out.append((doc, len(data), removed, runs, sha256(kept).hexdigest(), kept))
        kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)] if out else [pa.array([], k) for k in kinds], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _stretches_met_again(texts: DataFrame) -> DataFrame:
    """Stretches that have copies, or whose anchor has others (``open``), with the bytes of all that differ (``size``)."""
    spark = texts.sparkSession
    of_anchor, of_content = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    found = texts.select("text_id", "text").mapInArrow(_stretch_rows, _STRETCHES)
    found = found.withColumn("copies", F.count("*").over(of_content))
    found = found.withColumns({"low": F.min("content").over(of_anchor), "high": F.max("content").over(of_anchor), "size": F.sum(F.expr("(end - start) / copies")).over(of_anchor)})
    found = found.withColumn("open", F.expr("low != high OR inner")).filter("copies > 1 OR open")
    folder = files.run_folder(spark, "stretches")
    found.write.parquet(folder)
    return spark.read.parquet(folder)


def _pieces(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cuts stretches into pieces of at most SHARD_BYTES windows: stretch, number within it, start and end."""
    count = -(-(end - start - WINDOW + 1) // SHARD_BYTES)
    stretch, number = np.repeat(np.arange(len(start)), count), join_ranges(np.zeros(len(start), np.int64), count)
    first = start[stretch] + number * SHARD_BYTES
    return stretch, number, first, np.minimum(end[stretch], first + SHARD_BYTES + WINDOW - 1)


def _parts_to_compare(texts: DataFrame, found: DataFrame) -> DataFrame:
    """One of each open stretch with its bytes, and which of its anchor's shards it belongs to."""
    spark = texts.sparkSession
    wanted = spark.sparkContext.broadcast(bit_filter(found.filter("open").select("anchor"), "anchor"))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "text_id", "start", "bytes", "content"]
        seen: set[int] = set()
        for batch in batches:
            for own, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own in seen:
                    continue
                seen.add(own)
                data = text_bytes(text)
                anchor, content, start, end, _ = stretches(data)
                use = np.flatnonzero(maybe_in(wanted.value, anchor))
                if len(use):
                    stretch, number, start, end = _pieces(start[use], end[use])
                    parts = [data[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist(), strict=True)]
                    use = use[stretch]
                    yield pa.RecordBatch.from_arrays([pa.array(anchor[use]), pa.array(np.full(len(use), own)), pa.array(start.astype(np.int32)), pa.array(parts, pa.binary()), pa.array(content[use] + number)], names)
            if len(seen) > 1_000_000:
                seen.clear()

    parts = texts.select("text_id", "text").mapInArrow(contents, "anchor long, text_id long, start int, bytes binary, content long")
    one = parts.groupBy("anchor", "content").agg(F.first(F.struct("text_id", "start", "bytes")).alias("x"))
    folder = files.run_folder(spark, "shards")  # stored, so that its size decides how it is joined
    many = found.filter(F.col("open") & (F.col("size") > SHARD_BYTES)).groupBy("anchor")
    many.agg(F.ceil(F.max("size") / SHARD_BYTES).alias("shards")).write.parquet(folder)
    one = one.join(spark.read.parquet(folder), "anchor", "left").withColumn("shards", F.coalesce("shards", F.lit(1)))
    return one.select("anchor", F.pmod(F.xxhash64("content"), "shards").alias("shard"), "shards", "x.*")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row: its bytes without every WINDOW-byte string that also starts anywhere else in the table.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and the bytes ``kept``. Copies of a row,
    and repeats within one text, count; matches never cross texts. NULL texts are empty; other columns are ignored.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    found = _stretches_met_again(texts)
    parts = _parts_to_compare(texts, found).repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
    folder = files.run_folder(texts.sparkSession, "matches")
    parts.mapInArrow(_compare, _MATCHES).write.parquet(folder)
    matches = texts.sparkSession.read.parquet(folder)
    blocks = matches.filter("windows IS NOT NULL").select("anchor", "cut", "windows")
    merged = blocks.repartition("anchor", "cut").sortWithinPartitions("anchor", "cut").mapInArrow(_merge, _MATCHES)
    ranges = found.filter("copies > 1").select("text_id", "start", "end")
    ranges = ranges.union(matches.filter("windows IS NULL").select("text_id", "start", "end")).union(_joined(merged))
    lists = ranges.groupBy("text_id").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    return texts.join(lists, "text_id", "left").select("doc_id", "text", "ranges").mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
