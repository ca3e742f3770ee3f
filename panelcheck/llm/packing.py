"""Packs tokenized documents into as few training sequences of fixed length as best fit decreasing needs.

Every piece of a document is at most one sequence long, so the pieces of a whole corpus have no more different lengths
than a sequence has tokens. Best fit decreasing is planned on the counts of these lengths: sequences with the same space
left are filled together, and a segment tree over the space left finds the tightest in logarithmic time. The plan says
for each run of equally long pieces which sequences take them; the pieces then look up their places where they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcheck.llm import files
from panelcheck.llm.token_links import byte_alphabet

#: Words whose letters have only one lower-case form and no other way to be written, with closing punctuation.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿŒœ]*)([.,;:!?]*)")
#: Names of special tokens, and characters that Python takes for white space but the tokenizer does not.
NOT_BY_WORD = re.compile("<\\||[\x1c-\x1f]")
#: A worker forgets its words when it holds this many.
CACHE_WORDS = 800_000

PIECE = ["piece", "start", "length", "ids"]
ADDED = [*PIECE, "sequence_id", "offset"]


class TightestFit:
    """A segment tree over the space left in open sequences: which amounts occur, and the least that is enough."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.used = bytearray(2 * self.leaves)

    def set(self, space: int, used: bool) -> None:
        at = space + self.leaves
        self.used[at] = used
        while at > 1:
            at >>= 1
            self.used[at] = self.used[2 * at] or self.used[2 * at + 1]

    def find(self, least: int) -> int | None:
        """The smallest amount of at least ``least`` that occurs."""
        at = least + self.leaves
        while not self.used[at]:
            while at & 1:  # a right child: nothing further right below this parent
                at >>= 1
            if at == 0:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at + (not self.used[2 * at])
        return at - self.leaves


def plan_sequences(counts: dict[int, int], size: int) -> np.ndarray:
    """Best fit decreasing for ``counts`` pieces of each length.

    Rows of (length, first rank, sequence, pieces in each, offset): pieces of that length from that rank on, up to the
    next row's, go into consecutive sequences, so many in each, from that offset on.
    """
    open_runs: dict[int, list[tuple[int, int]]] = {}
    tree, plan, sequences = TightestFit(size), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            space = tree.find(length)
            if space is None:
                space, runs = size, [(sequences, -(-left // (size // length)))]
                sequences += runs[0][1]
            else:
                runs = open_runs[space]
            first, n = runs.pop()
            each = min(space // length, left)
            taken = min(n, left // each)
            plan.append((length, rank, first, each, size - space))
            rank, left = rank + taken * each, left - taken * each
            if n > taken:
                runs.append((first + taken, n - taken))
            open_runs[space] = runs
            tree.set(space, bool(runs))
            rest = space - each * length
            open_runs.setdefault(rest, []).append((first, taken))
            tree.set(rest, True)
    return np.array(plan, np.int64).reshape(-1, 5)


class WordTokens(dict):
    """The ids of each word, as bytes; a word is encoded when it is first met."""

    def __init__(self, tokenizer_file: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_file)
        self.alphabet = {b: c for c, b in byte_alphabet().items()}

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if plain := PLAIN_WORD.fullmatch(word):  # no need of the tokenizer's own slower clean-up
            parts = [p.lower().encode().decode("latin-1").translate(self.alphabet) for p in plain.groups() if p]
            ids = np.array([t.id for p in parts for t in self.tokenizer.model.tokenize(p)], "<u4").tobytes()
        else:
            ids = self.encode(word)
        if len(word) < 100:
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        """The tokenizer drops white space, so a text's ids are those of its words, unless it names special tokens."""
        if NOT_BY_WORD.search(text):
            return self.encode(text)
        if len(self) > CACHE_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


_worker: dict[str, WordTokens] = {}


def _tokens(key: str, tokenizer_file: Broadcast) -> WordTokens:
    """This worker's word ids for the tokenizer named ``key``."""
    if key not in _worker:
        _worker.clear()
        _worker[key] = WordTokens(tokenizer_file.value)
    return _worker[key]


def _pieces(docs: DataFrame, tokenizer_file: str, end_id: int, size: int) -> DataFrame:
    """Each document's pieces, with the task that made a piece and its number among the equally long ones there."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_file)
    key = hashlib.sha256(tokenizer_file.encode()).hexdigest()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task, made = _tokens(key, shared), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64).tolist()
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                of, piece, begin, length, rank, ids = [], [], [], [], [], []
                for row, text in enumerate(part.column(1)):
                    data = tokens.of_text(text.as_py() or "") + end
                    for at in range(0, len(data), 4 * size):
                        held = data[at : at + 4 * size]
                        n = len(held) // 4
                        of.append(row)
                        piece.append(at // (4 * size))
                        begin.append(at // 4)
                        length.append(n)
                        rank.append(made[n])
                        ids.append(held)
                        made[n] += 1
                columns = [part.column(0).take(pa.array(of, pa.int64())), pa.array(piece, pa.int32()), pa.array(begin, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array([task] * len(of), pa.int32()), pa.array(rank, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc", *PIECE, "task", "rank"])

    kept = docs.select(F.struct(F.lit(True).alias("row"), *[c for c in docs.columns if c not in ("text", *ADDED)]).alias("doc"), "text")
    schema = f"doc {kept.schema['doc'].dataType.simpleString()}, piece int, start long, length long, ids binary, task int, rank long"
    return kept.mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 4096) -> DataFrame:
    """One row for each piece of each document, with its place in a sequence; keeps all columns of ``docs`` but ``text``.

    A document is its text's ids and then ``end_id``. Only one longer than ``size`` is cut, into pieces of ``size`` and a
    last one. Adds ``piece`` (from 0), ``start`` (ids of the document before it), ``length``, ``ids`` (little-endian, 32
    bits each), ``sequence_id`` and ``offset``. Pieces fill a sequence from 0 without gaps. Columns of these names are
    replaced. Missing texts count as empty; repeated rows are packed each.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        made = _pieces(docs, f.read(), end_id, size)
    folder = files.run_folder(spark, "packing")
    made.write.parquet(folder)
    pieces = spark.read.parquet(folder)

    in_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = in_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r.length: r.n for r in in_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``size`` rows
    plan = plan_sequences(counts, size)
    plan = spark.sparkContext.broadcast(plan[np.lexsort((plan[:, 1], plan[:, 0]))])

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        row = plan.value[np.searchsorted(plan.value[:, 0] << 48 | plan.value[:, 1], length << 48 | rank, "right") - 1]
        nth = rank - row[:, 1]
        return pa.StructArray.from_arrays([pa.array(row[:, 2] + nth // row[:, 3]), pa.array(row[:, 4] + nth % row[:, 3] * length)], ["sequence_id", "offset"])

    placed = pieces.join(before, ["length", "task"]).withColumn("place", place(F.col("length"), F.col("rank") + F.col("before")))
    kept = [F.col("doc")[f].alias(f) for f in pieces.schema["doc"].dataType.names if f != "row"]
    return placed.select(*kept, *PIECE, "place.sequence_id", "place.offset")
