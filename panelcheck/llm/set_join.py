"""Exact similarity join of documents on their word shingles, and the groups that its links form.

Sets are joined size-aware. Small ones meet in fixed-size subsets: two sets are similar exactly when they share a
subset as large as their least overlap. Large ones meet in inverted lists. Single shingles would make the lists of
common passages very long, so a list belongs to all shingles of a set that fall into one slice of the hash space:
sets that differ in d shingles agree on all but d slices. No pair is lost, and exact counts decide on each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcheck.llm import files
from panelcheck.llm.bit_filter import bit_filter, maybe_in
from panelcheck.llm.components import connected_components
from panelcheck.llm.hashing import lower_ascii, mix, shingles, text_bytes, word_hashes

#: Similar means 100 * shared >= PERCENT * all shingles of both.
PERCENT = 80
#: Words of 64 bits in a set's parity sketch.
SKETCH = 32
#: Reading a list entry and checking a pair cost about this many times as much as writing a subset.
LIST_COST = 8
#: Pairs that each set picks for the first check; three join nearly all sets that more pairs would join.
PICKS = 3
_MARKS = [f"s{i}" for i in range(SKETCH)]
_MEMBERS = "doc_id long, n_shingles long, set_id long, fewest long, " + ", ".join(f"{s} long" for s in _MARKS)
_PART = np.uint64(0xA0761D6478BD642F)


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes; words are split at ASCII white space and A-Z lower-cased."""
    return np.unique(shingles(word_hashes(lower_ascii(text_bytes(text))), size))


def set_id(grams: np.ndarray) -> int:
    """The same number for equal sets."""
    return int(mix(np.array([mix(grams).sum(dtype=np.uint64)])).view(np.int64)[0])


def least_overlap(a: int, b: int) -> int:
    return ceil(PERCENT * (a + b) / (100 + PERCENT))


def most_difference(a: int, b: int) -> int:
    """The most shingles that only one of two similar sets has."""
    return (100 - PERCENT) * (a + b) // (100 + PERCENT)


def largest_partner(n: int) -> int:
    return 100 * n // PERCENT


def _slices(difference: int) -> int:
    """Slices to compare so that one that is not empty agrees: some to spare, as about a tenth are empty in both."""
    return difference + 1 + _spare(difference)


def _spare(difference: int) -> int:
    return 3 + difference // 5


@lru_cache(maxsize=1)
def small_limit() -> int:
    """The largest size whose subsets cost less to write than lists cost to read."""
    n = 1
    while sum(comb(n, least_overlap(n, b)) for b in range(ceil(PERCENT * n / 100), largest_partner(n) + 1) if least_overlap(n, b) <= n) <= LIST_COST * _slices(most_difference(n, n)):
        n += 1
    return n - 1


@lru_cache(maxsize=100_000)
def _size_groups(n: int) -> list[tuple[int, int, int, int]]:
    """For a set of ``n`` shingles, (upper size, slices in all, difference, spare) of each size group with larger partners.

    A set compares as many slices as its difference to the largest partner asks for. Larger sets compare more, so two
    sets compare at least those of the smaller one. ``spare`` is that of the smallest partner.
    """

    def difference(size: int) -> int:
        return most_difference(size, max(size, min(high, largest_partner(size))))

    out, low = [], small_limit()
    while low < largest_partner(n):
        high = low + max(2, low // 2)
        if n <= high:
            out.append((high, _slices(most_difference(high, high)), difference(n), _spare(difference(ceil(PERCENT * n / 100)))))
        low = high
    return out


def _salt(kind: int) -> np.uint64:
    """Keeps keys of different sizes apart."""
    return np.uint64(kind * 0xD6E8FEB86659FD93 % (1 << 64))


def join_keys(grams: np.ndarray) -> np.ndarray:
    """Keys of the subsets and lists a set is in; similar sets have one in common."""
    n, hashed = len(grams), mix(grams)
    keys = [np.zeros(0, np.uint64)]
    for b in range(ceil(PERCENT * n / 100), min(largest_partner(n), small_limit()) + 1) if n <= small_limit() else ():
        overlap = least_overlap(n, b)
        if overlap <= min(n, b):
            subsets = np.array(list(combinations(range(n), overlap)))
            salt = _salt(min(n, b) << 20 | max(n, b) << 1 | 1)
            keys.append(mix(hashed[subsets].sum(axis=1, dtype=np.uint64) + salt))
    for high, slices, difference, spare in _size_groups(n):
        place = ((grams >> np.uint64(32)) % np.uint64(slices)).astype(np.int64)
        sums = np.zeros(slices, np.uint64)
        np.add.at(sums, place, hashed)
        used = np.arange(_slices(difference))
        full = np.bincount(place, minlength=slices)[used] > 0
        if len(used) - np.count_nonzero(full) <= spare:
            used = used[full]  # else empty slices count too, as the partner's may be all that agrees
        keys.append(mix(sums[used] + _salt(high << 1) + used.astype(np.uint64) * _PART))
    return np.concatenate(keys)


def fewest_shared(grams: np.ndarray) -> int:
    """The fewest keys that this set has in common with any similar one of no smaller count.

    Of the slices compared, at most the difference disagree, and no more are empty in both than are empty here.
    """
    n, least = len(grams), 1 << 30
    if n <= small_limit():
        return 1
    for _, slices, difference, _ in _size_groups(n):
        place = ((grams >> np.uint64(32)) % np.uint64(slices)).astype(np.int64)
        full = np.count_nonzero(np.bincount(place, minlength=slices)[: _slices(difference)])
        least = min(least, full - difference)
    return max(1, least)


def _sketch(grams: np.ndarray) -> np.ndarray:
    """A bit for each remainder of the hashes: odd or even count. Two sketches differ at most as the sets do."""
    odd = np.bincount((grams % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t) for t in batch.column(1).to_pylist()]
        marks = np.array([_sketch(s) for s in sets], np.int64).reshape(-1, SKETCH).T
        columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_id(s) for s in sets], pa.int64()), pa.array([fewest_shared(s) for s in sets], pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, *[pa.array(np.ascontiguousarray(m)) for m in marks]], ["doc_id", "n_shingles", "set_id", "fewest", *_MARKS])


def _new_sets(texts: pa.Array, seen: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Sets of a task's texts, without those it has just met."""
    for text in texts.to_pylist():
        grams = shingle_set(text)
        own = set_id(grams)
        if len(grams) and own not in seen:
            seen.add(own)
            yield own, grams
        if len(seen) > 1_000_000:
            seen.clear()


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        for start in range(0, len(batch), 500):
            found = [(own, join_keys(grams)) for own, grams in _new_sets(batch.column(0).slice(start, 500), seen)]
            keys = np.concatenate([np.zeros(0, np.uint64), *[k for _, k in found]]).view(np.int64)
            own = np.repeat(np.array([s for s, _ in found], np.int64), [len(k) for _, k in found])
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own)], ["key", "set_id"])


def _needed_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Shingles of the sets in ``ids``.

    Sets are made again from the texts, and a bit filter of fixed size keeps most others out of the shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bit_filter(ids, "set_id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, len(batch), 500):
                found = [(own, g) for own, g in _new_sets(batch.column(0).slice(start, 500), seen) if maybe_in(shared.value, own)]
                grams = pa.array([g.view(np.int64) for _, g in found], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in found], pa.int64()), grams], ["set_id", "grams"])

    made = docs.select("text").mapInArrow(sets, "set_id long, grams array<long>")
    return made.groupBy("set_id").agg(F.first("grams").alias("grams"))


def _similar(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Of pairs (a, b) of set ids, those whose sets are similar."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = _needed_sets(docs, ids)
    joined = pairs.join(sets.toDF("a", "grams_a"), "a").join(sets.toDF("b", "grams_b"), "b")
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    return joined.filter(100 * shared >= PERCENT * (F.size("grams_a") + F.size("grams_b") - shared)).select("a", "b")


def _differing(words: list[str] = _MARKS) -> Column:
    """Bits in which the sketches of a pair differ."""
    return sum((F.bit_count(F.col(f"a_{s}").bitwiseXOR(F.col(f"b_{s}"))) for s in words), F.lit(0))


def _may_be_similar(words: list[str] = _MARKS) -> Column:
    """Rules pairs out by their sizes and by their sketches, which differ in no more bits than the sets."""
    size = F.col("a_n") + F.col("b_n")
    sizes = 100 * F.least("a_n", "b_n") >= PERCENT * F.greatest("a_n", "b_n")
    return sizes & ((100 + PERCENT) * _differing(words) <= (100 - PERCENT) * size)


def _seem_similar() -> Column:
    """The sketches differ in no more bits than those of two just similar sets do on average.

    Near half of all bits, sketches of very large sets no longer tell similar sets from others.
    """
    bits = 64 * SKETCH
    most = (100 - PERCENT) * (F.col("a_n") + F.col("b_n")) / (100 + PERCENT)
    return _differing() <= F.least(bits / 2 * (1 - F.exp(-2 * most / bits)), F.lit(0.45 * bits))


def _first_pairs(lists: DataFrame, marks: DataFrame, folded: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets that met at the head of a list and seem similar; each set picks at most ``PICKS`` of its own.

    A few random links for each set hold a group of copies together, so the pairs to check grow with the sets, not with
    the size of the groups. Pairs left out here are compared later, unless their sets are in one group by then.
    """
    met = lists.filter("set_id != first").select(F.least("set_id", "first").alias("a_set_id"), F.greatest("set_id", "first").alias("b_set_id")).distinct()
    met = met.join(_named(folded, "a"), "a_set_id").join(_named(folded, "b"), "b_set_id").filter(_may_be_similar(_MARKS[: SKETCH // 2]))
    met = files.stored(met.select("a_set_id", "b_set_id"), "met")
    met = met.join(_named(marks, "a"), "a_set_id").join(_named(marks, "b"), "b_set_id").filter(_may_be_similar() & _seem_similar())
    ends = met.select(F.col("a_set_id").alias("a"), F.col("b_set_id").alias("b")).select("a", "b", F.explode(F.array("a", "b")).alias("end"))
    place = F.row_number().over(Window.partitionBy("end").orderBy(F.xxhash64("a", "b"), "a", "b"))
    return ends.withColumn("place", place).filter(F.col("place") <= PICKS).select("a", "b").distinct()


def _open_lists(lists: DataFrame) -> DataFrame:
    """Entries of the lists whose sets are in more than one group."""
    in_list = Window.partitionBy("key")
    return lists.withColumns({"low": F.min("group").over(in_list), "high": F.max("group").over(in_list)}).filter("low != high").drop("low", "high")


def _named(df: DataFrame, side: str) -> DataFrame:
    return df.select(*[F.col(c).alias(c if c == "key" else f"{side}_{c}") for c in df.columns])


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of a table with ``doc_id`` and ``text``.

    Documents are linked when 100 * shared >= 80 * all of their distinct 5-word shingles. A component's id is the
    smallest doc_id that links reach. Texts without words are linked with nothing. Repeated rows stay repeated;
    rows without a doc_id link others but never name a component; other columns are ignored.

    Equal sets count as one. In each list, sets first meet one member only, another in every list. Checking a few of
    these pairs for each set joins nearly all copies. Then all pairs are compared that are still in different components and share enough lists.
    Intermediate results are stored, so that no plan the driver has to hold grows long.
    """
    docs = docs.select("doc_id", "text")
    members = files.stored(docs.mapInArrow(_members, _MEMBERS), "members")
    in_list = Window.partitionBy("key")
    mixed = F.col("set_id").bitwiseXOR(F.col("key"))  # orders each list in its own way, so that lists begin with different sets
    lists = docs.select("text").mapInArrow(_keys, "key long, set_id long").repartition("key")  # before the window adds a column
    lists = lists.withColumns({"first": F.min(mixed).over(in_list), "last": F.max(mixed).over(in_list)})
    lists = files.stored(lists.filter("first != last").select("key", "set_id", F.col("first").bitwiseXOR(F.col("key")).alias("first")).distinct(), "lists")

    marks = members.groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.first("fewest").alias("fewest"), *[F.first(s).alias(s) for s in _MARKS])
    marks = files.stored(marks.join(lists.select("set_id").distinct(), "set_id", "left_semi"), "marks")

    half = SKETCH // 2  # folded sketches of half the size rule most pairs out
    folded = marks.select("set_id", "n", *[F.col(_MARKS[i]).bitwiseXOR(F.col(_MARKS[i + half])).alias(_MARKS[i]) for i in range(half)])
    links = files.stored(_similar(docs, files.stored(_first_pairs(lists, marks, folded), "pairs")), "links")
    groups = files.stored(connected_components(links), "groups")

    left = lists.select("key", "set_id").join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    left = files.stored(_open_lists(left), "open").join(folded, "set_id")
    a, b = _named(left, "a"), _named(left, "b")
    open_pair = (F.col("a_set_id") < F.col("b_set_id")) & (F.col("a_group") != F.col("b_group"))
    rest = a.join(b, (a["key"] == b["key"]) & open_pair & _may_be_similar(_MARKS[:half])).groupBy("a_set_id", "b_set_id").agg(F.count("*").alias("shared"))
    rest = files.stored(rest, "met").join(_named(marks, "a"), "a_set_id").join(_named(marks, "b"), "b_set_id").filter(_may_be_similar())
    rest = rest.filter(F.col("shared") >= F.least("a_fewest", "b_fewest")).select(F.col("a_set_id").alias("a"), F.col("b_set_id").alias("b"))
    more = files.stored(_similar(docs, files.stored(rest, "pairs")), "links")
    groups = files.stored(connected_components(groups.toDF("a", "b").union(more)), "groups")

    smallest = members.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    smallest = files.stored(smallest, "smallest")
    named = smallest.join(smallest.groupBy("group").agg(F.min("doc_id").alias("component_id")), "group").select("set_id", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return members.join(named, "set_id").select("doc_id", "n_shingles", component.alias("component_id"))
