"""Stored tables and CSV exports keep every row and value, and a second write replaces the first."""

import tempfile

from compare_rows import rows_of
from panelcheck.plans import job
from panelcheck.schema import PANEL_SCHEMA, REPORT_SCHEMA
from panelcheck.sources.storage import read_csv, reload_table, store_table, with_row_sequence, write_csv
from pyspark.sql import functions as F

NAN, INF = float("nan"), float("inf")


def awkward_panel(spark):
    # made-up rows for the test: blanks, empty text, NULLs, NaN, infinities and repeated rows
    rows = [
        (1, " AB ", "2020Q1", 1.0, NAN, -0.0, INF, -INF, 1e-300, 0.1 + 0.2),
        (2, "", "", None, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0),
        (3, None, None, None, None, None, None, None, None, None),
        (3, None, None, None, None, None, None, None, None, None),
        (4, "Ñandú.NS", "2020Q2", 123456789.123456789, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0),
    ]
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def test_panel_csv_round_trip_is_exact_and_replaces(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    p = awkward_panel(spark)
    write_csv(p.limit(1), folder)
    write_csv(p, folder)
    back = read_csv(spark, folder, PANEL_SCHEMA)
    assert rows_of(back) == rows_of(p)
    assert back.filter(F.col("ticker") == "").count() == 1
    assert back.filter(F.col("ticker").isNull()).count() == 2


def test_report_csv_keeps_quotes_commas_dashes_and_orders_rows(spark):
    folder = tempfile.mkdtemp(prefix="report-")
    # made-up report rows for the test, with quoting hazards in the reason text
    rows = [
        ("B", "2020Q1", "STALE_PRICE_FEED", "Quarter-end price unchanged — likely stale"),
        ("A", None, "MISSING_FIELD", "Missing value(s) in: ['revenue_mm', 'net_income_mm']"),
        (None, "2020Q1", "MISSING_FIELD", 'say "hi", then  leave '),
        ("A", "2020Q1", "MISSING_FIELD", ""),
        ("A", "2020Q1", "MISSING_FIELD", ""),
    ]
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    first = job.export_report(report, folder + "/out").count()
    again = job.export_report(report, folder + "/out")
    got = sorted(again.collect(), key=lambda r: r.export_order)
    assert [r.export_order for r in got] == [1, 2, 3, 4, 5]
    assert [(r.ticker, r.quarter, r.reason) for r in got] == [
        ("A", "2020Q1", ""),
        ("A", "2020Q1", ""),
        ("A", None, "Missing value(s) in: ['revenue_mm', 'net_income_mm']"),
        (None, "2020Q1", 'say "hi", then  leave '),
        ("B", "2020Q1", "Quarter-end price unchanged — likely stale"),
    ]
    assert first == 5 and again.count() == 5


def test_stored_table_is_replaced_not_appended(spark):
    folder = tempfile.mkdtemp(prefix="table-")
    p = awkward_panel(spark)
    store_table(p, "panel_roundtrip", folder + "/t")
    store_table(p, "panel_roundtrip", folder + "/t")
    back = reload_table(spark, "panel_roundtrip")
    assert rows_of(back) == rows_of(p)
    assert back.schema == p.schema


def test_row_sequence_numbers_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("k", (F.col("id") * 7919) % 1000)
    out = with_row_sequence(df, [F.col("k")], "n").collect()
    assert sorted(r.n for r in out) == list(range(1, 1001))
    assert all(r.n == r.k + 1 for r in out)


def test_line_breaks_survive_a_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("A\nB", 1), ("C\r\nD", 2), ("E\rF", 3), ("plain", 4)], "name string, n int")
    write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_a_stream_reads_every_part_file_of_a_table(spark, tmp_path):
    from panelcheck.schema import TABLE_SCHEMAS
    from panelcheck.sources.tables import read_stream

    schema = TABLE_SCHEMAS["basket"]
    for part, ticker in enumerate(["AB", "CD"]):
        row = tuple(ticker if f.name == "ticker" else None for f in schema.fields)
        spark.createDataFrame([row], schema).write.mode("append").parquet(str(tmp_path / "basket.parquet"))
        query = read_stream(spark, str(tmp_path), "basket").writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start(str(tmp_path / "seen"))
        query.awaitTermination(60)
        assert spark.read.parquet(str(tmp_path / "seen")).count() == part + 1


def test_values_and_quarters_with_unusual_line_ends(spark):
    from panelcheck.functions.text import is_bad_number, parse_number, well_formed_quarter

    values = ["12\n", "12\u0085", " 12 ", "12x"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(parse_number("v"), is_bad_number("v")).collect()
    assert [tuple(r) for r in rows] == [(12.0, False)] * 3 + [(None, True)]
    labels = spark.createDataFrame([("2021Q1",), ("2021Q1\n",)], "q string").select(well_formed_quarter("q")).collect()
    assert [r[0] for r in labels] == [True, False]


def test_local_time_keeps_both_hours_when_clocks_go_back(spark):
    from panelcheck.operators.prices import local_time

    df = spark.sql("SELECT timestamp_seconds(s) AS bar_ts, 'Asia/Tokyo' AS exchange_tz FROM VALUES (1699160400), (1699164000) AS t(s)")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shown = [r[0].hour for r in df.select(local_time(df).alias("t")).orderBy("t").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shown == [14, 15]
