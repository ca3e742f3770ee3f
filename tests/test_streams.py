"""Streaming jobs end equal to their batch definitions, across batches, arrival orders and restarts."""

import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window, functions as F

from compare_rows import rows_of
from panelcheck.operators import prices, rules
from panelcheck.plans import ingest
from panelcheck.schema import TABLE_SCHEMAS
from panelcheck.sources.tables import read_table
from panelcheck.streaming import jobs as streams

SCALE = "odd"


def split_table(src: Path, name: str, parts: int, seed: int, shuffle: bool) -> list:
    """The table's rows as ``parts`` Arrow tables, optionally in shuffled order."""
    import numpy as np

    t = pq.read_table(src / f"{name}.parquet")
    idx = np.arange(t.num_rows)
    if shuffle:
        np.random.default_rng(seed).shuffle(idx)
    return [t.take(chunk) for chunk in np.array_split(idx, parts)]


def drop_files(folder: Path, pieces, start: int) -> None:
    for i, piece in enumerate(pieces, start=start):
        pq.write_table(piece, folder / f"part-{i:03d}.parquet")


def stream_of(spark, folder: Path, name: str):
    return spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(str(folder))


def run_in_two_sessions(spark, data_dir, name, job, parts=4, shuffle=True):
    """Runs ``job`` over the first half of the files, stops, adds the rest, and resumes from the checkpoint."""
    pieces = split_table(data_dir / SCALE, name, parts, seed=7, shuffle=shuffle)
    src = Path(tempfile.mkdtemp(prefix=f"src-{name}-"))
    out = tempfile.mkdtemp(prefix=f"out-{name}-")
    half = parts // 2
    drop_files(src, pieces[:half], 0)
    job(spark, stream_of(spark, src, name), out)
    drop_files(src, pieces[half:], half)
    return job(spark, stream_of(spark, src, name), out)


def table(spark, data_dir, name):
    return read_table(spark, str(data_dir / SCALE), name)


def test_row_rules_stream_equals_batch_rules(spark, data_dir):
    got = run_in_two_sessions(spark, data_dir, "quarter_panel", streams.stream_row_rules, shuffle=False)
    p = table(spark, data_dir, "quarter_panel")
    cols = ["line_no", "ticker", "quarter", "exception_type", "reason"]
    want = (
        rules.rule_missing_field(p).select(*cols)
        .unionByName(rules.rule_negative_equity_or_revenue(p).select(*cols))
        .unionByName(rules.rule_eps_reconciliation(p).select(*cols))
    )
    assert rows_of(got) == rows_of(want)


def test_latest_prices_stream_ignores_arrival_order(spark, data_dir):
    got = run_in_two_sessions(spark, data_dir, "price_bars", streams.stream_latest_prices)
    bars = prices.complete(table(spark, data_dir, "price_bars"))
    w = Window.partitionBy("ticker").orderBy(
        F.desc("bar_ts"), F.desc("close"), F.desc("volume"), F.asc("bar_interval")
    )
    want = bars.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        "ticker", "bar_ts", "bar_interval", "exchange_tz", "close", "volume"
    )
    assert rows_of(got) == rows_of(want)


def test_stale_bar_stream_joins_runs_across_batches(spark, data_dir):
    got = run_in_two_sessions(spark, data_dir, "price_bars", streams.stream_stale_bars)
    want = prices.stale_bar_runs(table(spark, data_dir, "price_bars"), 5)
    assert rows_of(got) == rows_of(want)


def test_incremental_report_equals_full_report(spark, data_dir):
    got = run_in_two_sessions(spark, data_dir, "quarter_panel", streams.incremental_exception_report)
    want = rules.exception_report(table(spark, data_dir, "quarter_panel"))
    assert rows_of(got) == rows_of(want)


def test_feed_ingest_stream_equals_batch_ingest(spark, data_dir):
    from panelcheck.plans.queries import default_as_of, feeds

    static = feeds(spark, str(data_dir / SCALE))
    inc = split_table(data_dir / SCALE, "income_items", 4, seed=3, shuffle=True)
    bal = split_table(data_dir / SCALE, "balance_items", 4, seed=4, shuffle=True)
    src_i = Path(tempfile.mkdtemp(prefix="src-income-"))
    src_b = Path(tempfile.mkdtemp(prefix="src-balance-"))
    out = tempfile.mkdtemp(prefix="out-feed-")

    def run():
        return streams.stream_feed_ingest(
            spark, stream_of(spark, src_i, "income_items"), stream_of(spark, src_b, "balance_items"),
            static, default_as_of(), out,
        )

    drop_files(src_i, inc[:2], 0)
    drop_files(src_b, bal[:2], 0)
    run()
    drop_files(src_i, inc[2:], 2)
    drop_files(src_b, bal[2:], 2)
    got = run()
    want = ingest.ingest_feeds_to_panel(static, default_as_of()).panel
    assert rows_of(got) == rows_of(want)


def test_upsert_keeps_latest_line_and_is_idempotent(spark, data_dir):
    p = table(spark, data_dir, "quarter_panel")
    empty = spark.createDataFrame([], p.schema)
    once, rejects = streams.upsert_panel_delivery(empty, p)
    twice, _ = streams.upsert_panel_delivery(once, p)
    assert rows_of(once) == rows_of(twice)
    w = Window.partitionBy("ticker", "quarter").orderBy(F.desc("line_no"))
    want = p.dropna(subset=["ticker", "quarter"]).withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    assert rows_of(once) == rows_of(want)
    assert rejects.count() == p.filter(F.col("ticker").isNull() | F.col("quarter").isNull()).count()


@pytest.mark.parametrize("name", ["quarter_panel", "price_bars"])
def test_stream_reader_reads_landed_table(spark, data_dir, name):
    from panelcheck.sources.tables import read_stream

    out = tempfile.mkdtemp(prefix="out-reader-")
    q = (
        read_stream(spark, str(data_dir / SCALE), name)
        .writeStream.format("parquet")
        .option("path", out + "/data")
        .option("checkpointLocation", out + "/cp")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    assert spark.read.parquet(out + "/data").count() == table(spark, data_dir, name).count()


def test_stream_tables_keep_the_newest_rows_of_each_company(spark):
    """Updates, emptied companies and a NULL ticker; a batch that broke off counts only once it is repeated."""
    from pyspark.sql import types as T

    from panelcheck.streaming.tables import StreamTables

    schema = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("v", T.LongType())])
    folder = tempfile.mkdtemp(prefix="stream-tables-")
    tables = StreamTables(spark, folder, {"t": schema})
    assert tables.current("t").count() == 0
    tables.finish(tables.add("t", spark.createDataFrame([("A", 1), ("A", 1), ("B", 2), (None, 3)], schema), 0), 0)
    tables.add("t", spark.createDataFrame([("A", 10)], schema), 1)
    assert rows_of(tables.current("t")) == sorted([("A", 1), ("A", 1), ("B", 2), (None, 3)], key=repr)

    again = StreamTables(spark, folder, {"t": schema})
    touched = spark.createDataFrame([("A",), ("B",)], "ticker string")
    again.add("t", spark.createDataFrame([("A", 10)], schema), 1)
    received = again.received("t", touched, 1)
    assert rows_of(received) == sorted([("A", 1), ("A", 1), ("A", 10), ("B", 2)], key=repr)
    again.finish(touched, 1)
    assert rows_of(again.current("t")) == sorted([("A", 10), (None, 3)], key=repr)


def test_quarantine_holds_each_bad_line_once(spark, data_dir):
    """A company that later batches touch again does not repeat its bad lines."""
    from panelcheck.plans.queries import default_as_of, feeds

    static = feeds(spark, str(data_dir / SCALE))
    src_i, src_b = Path(tempfile.mkdtemp(prefix="src-income-")), Path(tempfile.mkdtemp(prefix="src-balance-"))
    out = tempfile.mkdtemp(prefix="out-quarantine-")
    drop_files(src_i, split_table(data_dir / SCALE, "income_items", 3, seed=5, shuffle=True), 0)
    drop_files(src_b, split_table(data_dir / SCALE, "balance_items", 1, seed=5, shuffle=True), 0)
    streams.stream_feed_ingest(
        spark, stream_of(spark, src_i, "income_items"), stream_of(spark, src_b, "balance_items"), static, default_as_of(), out
    )
    from panelcheck.streaming.tables import StreamTables

    got = StreamTables(spark, f"{out}/tables", {"quarantine": streams.LINE_SCHEMA}).current("quarantine")
    want = ingest.ingest_feeds_to_panel(static, default_as_of()).quarantine
    assert want.count() > 0
    assert rows_of(got) == rows_of(want.select(got.columns))


def test_runs_of_equal_closes_take_bars_as_received(spark):
    from panelcheck.operators.prices import runs_of_equal_closes

    # made up for the test: day 2 came twice, day 5 with two closes, day 8 once without one
    closes = [(1, 7.0), (2, 7.0), (2, 7.0), (3, 7.0), (4, 7.0), (5, 7.0), (5, 8.0), (6, 7.0), (7, 7.0), (8, None), (8, 7.0), (9, 6.0)]
    bars = spark.createDataFrame([("A", d, c) for d, c in closes], "ticker string, day int, close double")
    bars = bars.select("ticker", F.timestamp_seconds(F.col("day") * 86400).alias("bar_ts"), "close")
    runs = runs_of_equal_closes(bars, 3).select(F.dayofmonth("run_start"), F.dayofmonth("run_end"), "run_length", "close").collect()
    assert sorted(map(tuple, runs)) == [(2, 5, 4, 7.0), (7, 9, 3, 7.0)]
