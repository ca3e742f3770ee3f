"""Near-copy groups equal those of a direct comparison of all pairs. All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from panelcheck.llm import files, set_join
from panelcheck.llm.bit_filter import split_by_filter


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def direct_groups(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(i, len(sets[i]), group[i]) for i in range(len(texts))]


@pytest.mark.parametrize("seed", range(3))
def test_groups_equal_those_of_all_pairs(spark, seed):
    files.ship_package(spark)
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    notice = rng.choices(words, k=40)
    texts = [None, "", " ", "A b", "a  B", "a b c d e f", "a b c d e g"]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([4, 9, 12, 30, 90, 400, 1500]))
        for _ in range(rng.choice([1, 3, 12])):  # copies with so many changes that some are just similar and others just not
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 35))):
                at = rng.randrange(len(copy))
                copy[at : at + rng.choice([0, 1, 1, 2])] = rng.choices(words, k=rng.choice([0, 1, 1, 3]))
            texts.append(" ".join(copy + (notice if rng.random() < 0.4 else [])))
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert sorted(map(tuple, set_join.similar_groups(docs).collect())) == direct_groups(texts)


def test_similar_sets_share_as_many_keys_as_they_count_on():
    rng = np.random.default_rng(5)
    for _ in range(1500):
        n = int(rng.choice([8, 15, 40, 130, 700, 3000]) * rng.uniform(1, 1.4))
        grams = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2))
        most = int(len(grams) * rng.uniform(0, 0.25))
        gone = int(rng.integers(0, most + 1))
        other = np.unique(np.concatenate([rng.permutation(grams)[gone:], rng.integers(0, 1 << 63, int(rng.integers(0, most + 1)), dtype=np.uint64)]))
        shared = len(np.intersect1d(grams, other))
        if 100 * shared >= 80 * (len(grams) + len(other) - shared):
            keys = len(np.intersect1d(set_join.join_keys(grams), set_join.join_keys(other)))
            assert keys >= min(set_join.fewest_shared(grams), set_join.fewest_shared(other))


def test_checked_pairs_grow_with_the_sets_not_with_the_size_of_a_group(spark, monkeypatch):
    files.ship_package(spark)
    rng = random.Random(7)
    base = [f"w{rng.randrange(5000)}" for _ in range(300)]
    texts = []
    for i in range(60):  # all similar to each other
        copy = list(base)
        copy[rng.randrange(300)] = f"x{i}"
        texts.append(" ".join(copy))
    checked, similar = [], set_join._similar

    def counted(docs, pairs):
        checked.append(pairs.count())
        return similar(docs, pairs)

    monkeypatch.setattr(set_join, "_similar", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in set_join.similar_groups(docs).collect()} == {0}
    assert 59 <= sum(checked) <= 3 * 60


def test_no_documents(spark):
    assert set_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def shuffled_bytes(node):
    """Size of all rows that the exchanges of a finished plan have dealt out."""
    inner = {"AdaptiveSparkPlan": "executedPlan", "ShuffleQueryStage": "plan", "ResultQueryStage": "plan"}.get(node.nodeName())
    if inner:
        return shuffled_bytes(getattr(node, inner)())
    own = node.metrics().apply("dataSize").value() if node.nodeName() == "Exchange" else 0
    return own + sum(shuffled_bytes(node.children().apply(i)) for i in range(node.children().size()))


@pytest.mark.parametrize(
    ("stage", "expected"),
    [(corpus_pipeline.drop_near_copies, [*range(300)]), (corpus_pipeline.drop_benchmark_leaks, [0, 1, 1, 2, 3, 4, *range(6, 301)])],
)
def test_texts_that_surely_stay_are_not_shuffled(spark, tmp_path, stage, expected):
    rng = random.Random(11)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(200)) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (300, texts[0]), (1, texts[1])], "doc_id long, text string")
    spark.createDataFrame([(1, " ".join(texts[5].split()[:40]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large for Spark to choose a broadcast itself
    try:
        kept = stage(spark, docs, str(tmp_path))
        ids = [r.doc_id for r in kept.collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(ids) == expected
    assert shuffled_bytes(kept._jdf.queryExecution().executedPlan()) < sum(map(len, texts)) / 4


def test_no_plan_grows_long(spark, monkeypatch):
    files.ship_package(spark)
    exchanges, write = [], DataFrameWriter.parquet

    def counted(self, *args, **options):
        exchanges.append(self._df._jdf.queryExecution().executedPlan().toString().count("Exchange "))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", counted)
    docs = spark.createDataFrame([(i, f"a b c d e f g h {i % 3}") for i in range(9)], "doc_id long, text string")
    groups = set_join.similar_groups(docs)
    exchanges.append(groups._jdf.queryExecution().executedPlan().toString().count("Exchange "))
    assert max(exchanges) <= 12, exchanges


def test_the_filter_splits_rows_without_losing_any(spark):
    ids = spark.range(0, 1 << 40, 1 << 33).selectExpr("xxhash64(id) AS known")
    rows = spark.range(0, 1 << 40, 1 << 31).selectExpr("id", "xxhash64(id) AS own")
    clear, unsure = split_by_filter(rows, F.col("own"), ids, "known")
    known = {r.known for r in ids.collect()}
    assert known <= {r.own for r in unsure.collect()}
    assert clear.count() + unsure.count() == 512 and unsure.count() < 140
