"""The tree of shared conversation beginnings: one node for each distinct sequence of first turns.

Conversations become rows of turn digests, in the order of these rows, so that all that begin alike are neighbours. Each
slice of neighbours is peeled from its greatest depth: conversations that end there join the nodes that survive from
below, nodes with the same beginning merge, and all lose their last turn. Every node is thus found and summed up in the
same step. Only the nodes on the way to a slice's first and last conversation can go on in the next slice; their sums
are added up in the end. No step holds more than a slice, however many conversations begin alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcheck.llm import files
from panelcheck.llm.hashing import join_ranges

#: Conversation ids in one range of 2**ID_RANGE; ids of equal conversations are joined by ranges first.
ID_RANGE = 12

_NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, size long, path binary, parent_path binary"
NODE_COLUMNS = [c.split()[0] for c in _NODES.split(", ")]
RESULT = NODE_COLUMNS[:8]
_NO_ENDS = hashlib.sha256().hexdigest()


def _paths(turns: np.ndarray) -> list[bytes]:
    """A name for each beginning of a conversation, from no turn to all."""
    digest = hashlib.blake2b(digest_size=16)
    out = [digest.digest()]
    for turn in turns:
        digest.update(turn.tobytes())
        out.append(digest.digest())
    return out


def peel(turns: np.ndarray, sizes: np.ndarray, starts: np.ndarray, ended: np.ndarray, first_id: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
    """Nodes of different conversations in order: row i has the turns from ``starts[i]`` to ``starts[i + 1]``.

    ``ended`` counts the conversations of a row, ``first_id`` is their smallest id and ``ends`` their ids' digest. A node
    with a ``path`` may go on in other slices; its sums leave out children that have a path too.
    """
    depth = np.diff(starts)
    both = np.minimum(depth[1:], depth[:-1])
    row = np.repeat(np.arange(len(both)), both)
    place = join_ranges(np.zeros(len(both), np.int64), both)
    unlike = turns[starts[row] + place] != turns[starts[row + 1] + place]
    shared = np.append(0, both)  # turns in common with the row before
    np.minimum.at(shared, row[unlike] + 1, place[unlike])
    paths = {0: _paths(turns[: starts[1]]), len(depth) - 1: _paths(turns[starts[-2] :])}

    by_depth = np.argsort(-depth, kind="stable")
    levels = np.searchsorted(-depth[by_depth], -np.arange(depth.max(), -2, -1))
    names = ["row", "n_convs", "conv_id", "n_leaves", "saved_tokens", "open"]
    alive = {c: np.zeros(0, np.int64) for c in names}
    out, below = [], None
    for level, start, end in zip(range(depth.max(), -1, -1), levels, levels[1:], strict=False):
        new = by_depth[start:end]
        nothing = np.zeros(len(new), np.int64)
        items = {c: np.concatenate([alive[c], v]) for c, v in zip(names, [new, ended[new], first_id[new], nothing, nothing, nothing], strict=True)}
        child = np.arange(len(items["row"])) < len(alive["row"])
        order = np.argsort(items["row"], kind="stable")
        items, child = {c: v[order] for c, v in items.items()}, child[order]
        head = np.flatnonzero((shared[items["row"]] < level) | (np.arange(len(order)) == 0))
        node = np.cumsum(np.isin(np.arange(len(order)), head)) - 1
        rows, inner = items["row"][head], child & (items["open"] == 0)

        n = np.add.reduceat(items["n_convs"], head)
        size = sizes[starts[rows] + level - 1] if level else np.zeros(len(rows), np.int64)
        is_open = np.zeros(len(rows), np.int64)
        is_open[0] |= items["row"][0] == 0
        is_open[-1] |= depth[-1] >= level
        children = np.add.reduceat(inner.astype(np.int64), head)
        leaves = np.add.reduceat(np.where(inner, items["n_leaves"], 0), head)
        saved = np.add.reduceat(np.where(inner, items["saved_tokens"], 0), head)
        own = is_open == 0
        at_end = np.full(len(rows), None, object)
        at_end[node[~child]] = ends[items["row"][~child]]
        alive = {
            "row": rows,
            "n_convs": n,
            "conv_id": np.minimum.reduceat(items["conv_id"], head),
            "n_leaves": np.where(own & (children == 0), 1, leaves),
            "saved_tokens": saved + np.where(own, (n - 1) * size, 0),
            "open": is_open,
        }
        path = [None] * len(rows)
        for i in np.flatnonzero(is_open):
            path[i] = paths[0 if rows[i] == 0 else len(depth) - 1][level]
        if below is not None:
            up = node[child]
            below["parent_conv_id"] = np.where(is_open[up] == 1, None, alive["conv_id"][up])
            below["parent_path"] = [path[i] for i in up]
            out.append(below)
        below = pd.DataFrame({c: alive[c] for c in names[1:5]} | {"depth": level, "n_children": children, "ends_sha256": at_end, "size": size, "path": path})
    out.append(below.assign(parent_conv_id=None, parent_path=None))
    return pd.concat(out, ignore_index=True)


def _slices(batches: Iterator[pa.RecordBatch], slice_turns: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Different conversations of a sorted stream, with the digest of all their ids, one slice after the other."""
    rows, held, last, digest = [], 0, None, None

    def made() -> tuple[np.ndarray, ...]:
        turns, sizes, ended, first, digests = zip(*rows, strict=True)
        starts = np.concatenate([[0], np.cumsum([len(t) for t in turns])])
        return np.concatenate(turns), np.concatenate(sizes), starts, np.array(ended), np.array(first), np.array([d.hexdigest() for d in digests], object)

    for batch in batches:
        turn_lists, size_lists = batch.column(0), batch.column(1)
        for i, (ids, n, first) in enumerate(zip(*(batch.column(c).to_pylist() for c in (2, 3, 4)), strict=True)):
            turns = turn_lists[i].values.to_numpy(zero_copy_only=False)
            if last is not None and np.array_equal(turns, last):
                digest.update(b"," + ids.encode())
                rows[-1][2] += n
                continue
            if held > slice_turns:
                yield made()
                rows, held = [], 0
            last, digest = turns, hashlib.sha256(ids.encode())
            rows.append([turns, size_lists[i].values.to_numpy(zero_copy_only=False), n, first, digest])
            held += len(turns) + 1
    if rows:
        yield made()


def node_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in _NODES.split(", "))])


def merge_open(nodes: pd.DataFrame) -> pd.DataFrame:
    """Adds up the nodes that several slices share, from the deepest to the root."""
    sums = {"n_convs": "sum", "n_children": "sum", "n_leaves": "sum", "saved_tokens": "sum", "conv_id": "min", "depth": "first", "size": "first", "parent_path": "first", "ends_sha256": "first"}
    nodes = nodes.groupby("path").agg(sums)  # "first" passes over missing values
    levels = []
    for _, level in sorted(nodes.groupby("depth"), key=lambda x: -x[0]):
        if levels:
            up = levels[-1].groupby("parent_path").agg(n_children=("depth", "size"), n_leaves=("n_leaves", "sum"), saved_tokens=("saved_tokens", "sum"))
            level = level.copy()
            level[list(up.columns)] += up.reindex(level.index, fill_value=0)
        level = level.assign(n_leaves=level["n_leaves"].where(level["n_children"] > 0, 1), saved_tokens=level["saved_tokens"] + (level["n_convs"] - 1) * level["size"])
        levels.append(level)
    out = pd.concat(levels)
    return out.assign(parent_conv_id=out["parent_path"].map(out["conv_id"]).astype("Int64")).reset_index()


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, slice_turns: int = 500_000) -> DataFrame:
    """One row for each distinct sequence of first turns (role, text) of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns follow their number,
    missing ones first; turns with the same number have a fixed order. Missing roles and texts count as empty. Rows
    without a ``conv_id`` belong to no conversation. ``conversations`` may list more ``conv_id`` that have no turns.
    A slice ends after ``slice_turns`` turns; one conversation may be longer.

    Every node has ``conv_id`` (its smallest member) and ``depth``, which together name it, ``parent_conv_id`` (none for
    the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes below or at it), ``saved_tokens`` (bytes
    of repeated last texts, over its subtree) and ``ends_sha256`` (digest of the ids of members that end here). Without
    conversations there are no nodes.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(F.length(role), role, text).alias("digest"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    whole = rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    whole = whole.select("conv_id", F.col("turns.digest").alias("turns"), F.col("turns.size").alias("sizes"))

    alike = whole.groupBy("turns", "sizes", F.shiftright("conv_id", ID_RANGE).alias("range")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    alike = alike.select("turns", "sizes", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"), F.size("ids").cast("long").alias("n"), F.col("ids")[0].alias("first"), "range")
    folder = files.run_folder(spark, "prefix-tree")

    def peeled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, slice_turns):
            yield from pa.Table.from_pandas(peel(*part), node_schema(), preserve_index=False).to_batches(100_000)

    alike.repartitionByRange("turns").sortWithinPartitions("turns", "range").drop("range").mapInArrow(peeled, _NODES).write.parquet(folder)
    nodes = spark.read.parquet(folder)

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b for b in batches if len(b)]
        if held:
            yield merge_open(pd.concat(held))[NODE_COLUMNS]

    # no more rows than the slices' first and last conversations have turns
    shared = nodes.filter("path IS NOT NULL").coalesce(1).mapInPandas(merged, _NODES)
    shared.write.parquet(f"{folder}-shared")
    shared = spark.read.parquet(f"{folder}-shared")
    parents = shared.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("shared_parent"))
    inner = nodes.filter("path IS NULL").join(parents, "parent_path", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_parent"))
    return inner.select(*RESULT).unionByName(shared.select(*RESULT)).fillna(_NO_ENDS, ["ends_sha256"])
