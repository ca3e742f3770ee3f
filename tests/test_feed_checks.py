"""Dollar amounts, matching with the feeds, explanations, corrections, the review queue and changes between runs."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from panelcheck.operators import currency, feed_checks, triage
from panelcheck.plans import ingest, job, queries
from panelcheck.schema import BASKET_SCHEMA, COMPANY_INFO_SCHEMA, FX_RATES_SCHEMA, INGESTED_PANEL_SCHEMA, MEASURES, PANEL_SCHEMA, PRICE_BARS_SCHEMA, STATEMENT_SCHEMA

NAN = float("nan")
VERDICTS = "review_id long, ticker string, quarter string, exception_type string, verdict string, reviewed_at timestamp"


def panel(spark, *rows):
    """Panel lines given as (ticker, quarter, measures by name); others are 100."""
    return spark.createDataFrame([(i, t, q, *[m.get(c, 100.0) for c in MEASURES]) for i, (t, q, m) in enumerate(rows)], PANEL_SCHEMA)


def at(day):
    return datetime(2020, 1, day)


def test_rates_are_corrected_filled_and_ignored_as_stated(spark):
    info = [("EU", "EUR", at(2)), ("EU", None, at(3)), ("EU", "GBP", at(1)), ("TIE", "JPY", at(1)), ("TIE", "CHF", at(1)), ("US", "USD", at(1))]
    info = spark.createDataFrame([(t, None, None, c, None, f) for t, c, f in info], COMPANY_INFO_SCHEMA)
    rates = [("EUR", date(2020, 3, 30), 2.0, at(1)), ("EUR", date(2020, 3, 30), 3.0, at(2)), ("EUR", date(2020, 3, 30), 2.5, at(2))]
    rates += [("EUR", date(2020, 3, 31), bad, at(1)) for bad in (None, NAN, 0.0, -1.0, float("inf"))] + [("EUR", date(2020, 4, 1), 9.0, at(1)), ("CHF", date(2020, 7, 1), 7.0, at(1))]
    p = panel(spark, ("EU", "2020Q1", {}), ("EU", "2020Q1", {"revenue_mm": NAN}), ("EU", "2019Q4", {}), ("EU", "2020-Q1", {}), ("TIE", "2020Q2", {}), ("TIE", "2020Q3", {}), ("US", None, {}), (None, "2020Q1", {}), ("?", "2020Q1", {}))
    rows = currency.currency_normalized_panel(p, info, spark.createDataFrame(rates, FX_RATES_SCHEMA)).orderBy("line_no").collect()
    assert [r.usd_rate for r in rows] == [3.0, 3.0, None, None, None, 7.0, 1.0, None, None]
    assert [r.revenue_mm for r in rows] == [300.0, None, None, None, None, 700.0, 100.0, None, None]
    assert {r.shares_out_mm for r in rows} == {100.0}


def test_market_totals_count_each_company_once(spark):
    info = spark.createDataFrame([("A", None, None, "USD", None, at(1))], COMPANY_INFO_SCHEMA)
    basket = spark.createDataFrame([("A", "US", None), ("A", "US", None), ("B", "US", None)], BASKET_SCHEMA)
    p = panel(spark, ("A", "2020Q1", {"revenue_mm": 1.0}), ("A", "2020Q1", {"revenue_mm": 2.0, "net_income_mm": None}), ("B", "2020Q1", {}), ("C", "2020Q1", {}))
    rows = currency.market_quarter_totals(p, info, spark.createDataFrame([], FX_RATES_SCHEMA), basket).collect()
    assert {tuple(r) for r in rows} == {("US", "2020Q1", 2, 1, 2.0, None, 100.0, 10_000.0), ("unknown", "2020Q1", 1, 1, None, None, None, None)}


def feed_panel(spark, *rows):
    return spark.createDataFrame([(t, end, q, *[m.get(c, 100.0) for c in MEASURES]) for t, end, q, m in rows], INGESTED_PANEL_SCHEMA)


def test_both_sides_keep_repeated_and_unmatched_rows(spark):
    feed = feed_panel(spark, ("A", date(2020, 1, 31), "2020Q1", {"revenue_mm": 5.0}), ("A", date(2020, 3, 31), "2020Q1", {"net_income_mm": None}), ("B", date(2020, 3, 31), "2020Q1", {}))
    p = panel(spark, ("A", "2020Q1", {"revenue_mm": 102.0}), ("A", "2020Q1", {"revenue_mm": 102.1, "total_assets_mm": NAN}), ("C", "2020Q1", {}), (None, "2020Q1", {}), ("A", None, {}))
    got = {(r.line_no, r.ticker, r.period_end, r.status, tuple(r.differing)) for r in feed_checks.panel_feed_reconciliation(p, feed).collect()}
    end = date(2020, 3, 31)
    assert got == {
        (0, "A", end, "matched", ("net_income_mm",)),
        (1, "A", end, "matched", ("revenue_mm", "net_income_mm", "total_assets_mm")),
        (2, "C", None, "panel_only", ()),
        (3, None, None, "panel_only", ()),
        (4, "A", None, "panel_only", ()),
        (None, "B", end, "feed_only", ()),
    }


def test_first_explanations(spark):
    quarters = [f"{y}Q{q}" for y in range(2012, 2022) for q in range(1, 5)]

    def series(ticker, **at_last):
        return [(ticker, q, {"revenue_mm": 1000.0 * (1 + 0.001 * (k % 5)) * (60 if q == "2021Q2" else 1), "eps_reported": 1.0, "quarter_end_price": 10.0 + k}) for k, q in enumerate(quarters)]

    eps = [("E", "2020Q1", {"eps_reported": 100.0}), ("E", "2020Q2", {"eps_reported": 0.01}), ("E", "2020Q3", {"eps_reported": 3.0})]
    eps = [(t, q, m | {"quarter_end_price": float(k)}) for k, (t, q, m) in enumerate(eps)]
    stale = [(t, q, {"eps_reported": 1.0}) for t in ("MOVED", "STILL", "NONE") for q in ("2020Q1", "2020Q2", "2020Q3")]
    income = [("R", date(2021, 5, 31), "Total Revenue", v, at(d)) for v, d in (("1", 1), ("2", 2), ("2", 2))] + [("O", date(2021, 5, 31), "Net Income", v, at(1)) for v in "12"]
    bars = [(t, datetime(2020, m, d), "UTC", "1d", float(d if t == "MOVED" else 5), 1) for t in ("MOVED", "STILL") for m in (2, 5, 8) for d in (3, 4)]
    p = panel(spark, *series("R"), *series("O"), *eps, *stale)
    rows = feed_checks.flag_explanations(p, spark.createDataFrame(income, STATEMENT_SCHEMA), spark.createDataFrame(bars, PRICE_BARS_SCHEMA)).collect()
    got = {(r.ticker, r.quarter): r.explanation for r in rows}
    assert len(got) == len(rows)
    assert got == {("R", "2021Q2"): "restated", ("O", "2021Q2"): "one_off_event", ("E", "2020Q1"): "units_error", ("E", "2020Q2"): "units_error", ("E", "2020Q3"): "one_off_item"} | {
        (t, q): e for t, e in (("MOVED", "stale_feed"), ("STILL", "price_unchanged"), ("NONE", "unconfirmed")) for q in ("2020Q1", "2020Q2", "2020Q3")
    }


def test_confirmed_errors_take_the_feeds_values(spark):
    p = panel(spark, ("A", "2020Q1", {"revenue_mm": -5.0}), ("A", "2020Q2", {"revenue_mm": None, "total_assets_mm": None}), ("A", "2020Q3", {"eps_reported": 9.0}), ("B", "2020Q1", {"total_equity_mm": -1.0}))
    p = p.withColumn("quarter_end_price", F.col("line_no") * 1.5).withColumn("eps_reported", F.when(F.col("eps_reported") == 9.0, 9.0).otherwise(1.0))
    negative, missing, eps = "NEGATIVE_EQUITY_OR_REVENUE", "MISSING_FIELD", "EPS_RECONCILIATION_MISMATCH"
    verdicts = [("A", "2020Q1", negative, "genuine_event", 1), ("A", "2020Q1", negative, "data_error", 2), ("A", "2020Q2", missing, "data_error", 1), ("A", "2020Q3", eps, "data_error", 1), ("A", "2020Q3", eps, "genuine_event", 1), ("B", "2020Q1", negative, "data_error", 1)]
    verdicts = spark.createDataFrame([(i, *v[:4], at(v[4])) for i, v in enumerate(verdicts)], VERDICTS)
    feed = feed_panel(spark, ("A", date(2020, 3, 31), "2020Q1", {"revenue_mm": 50.0, "net_income_mm": 1.0}), ("A", date(2020, 6, 30), "2020Q2", {"total_assets_mm": None}))
    lines = feed_checks.corrected_lines(p, verdicts, feed)
    rows = feed_checks.with_open_types(lines, verdicts).orderBy("line_no").collect()
    assert [(r.revenue_mm, r.corrected, r.open_types) for r in rows] == [(50.0, ["revenue_mm"], []), (100.0, ["revenue_mm"], [missing]), (100.0, [], []), (100.0, [], [negative])]


def test_later_verdicts_change_nothing_and_ranks_have_no_gaps(spark, data_dir):
    p, verdicts = queries.panel(spark, str(data_dir / "sf0.01")), queries.all_verdicts(spark, str(data_dir / "sf0.01"))
    as_of = F.lit("2026-02-15").cast("timestamp")
    rows = triage.flag_review_queue(p, verdicts, as_of, capacity=7).collect()
    early = triage.flag_review_queue(p, verdicts.filter(F.col("reviewed_at") < as_of), as_of, capacity=7).collect()
    assert {tuple(r) for r in rows} == {tuple(r) for r in early}
    queue = sorted((r for r in rows if not r.reviewed), key=lambda r: r.queue_rank)
    assert [r.queue_rank for r in queue] == list(range(1, len(queue) + 1))
    assert [r.review_day for r in queue] == [k // 7 + 1 for k in range(len(queue))]
    assert queue == sorted(queue, key=lambda r: (-r.p_data_error, r.line_no, r.exception_type))
    assert all(r.queue_rank is None for r in rows if r.reviewed) and any(r.reviewed for r in rows)
    nothing = triage.flag_review_queue(p, verdicts, F.lit("1990-01-01").cast("timestamp")).collect()
    assert len(nothing) == len(rows) and not any(r.reviewed or r.p_data_error for r in nothing)


@pytest.fixture
def small_feeds(spark):
    """Two companies; the second's statements fail to parse from the second delivery on."""
    lines = []
    for t in ("A", "B"):
        for q, month in enumerate((3, 6, 9)):
            values = {"Total Revenue": "-1e6" if q == 0 else "1e6", "Net Income": "1e6", "Diluted EPS": "1", "Stockholders Equity": "1e6", "Total Assets": "1e6"}
            lines += [(t, date(2020, month, 30), i, v, datetime(2020, month + 1, 1)) for i, v in values.items()]
    late = [("A", date(2020, 3, 30), "Total Revenue", "5e6", datetime(2020, 12, 1)), ("A", date(2020, 6, 30), "Total Revenue", "-5e6", datetime(2020, 12, 1)), ("B", date(2020, 6, 30), "Net Income", "bad", datetime(2020, 12, 1))]
    lines = spark.createDataFrame(lines + late, STATEMENT_SCHEMA)
    income = F.col("item").isin("Total Revenue", "Net Income", "Diluted EPS")
    info = spark.createDataFrame([(t, None, None, "USD", 1e6, datetime(2020, 1, 1)) for t in "AB"], COMPANY_INFO_SCHEMA)
    basket = spark.createDataFrame([(t, "US", None) for t in "AB"], BASKET_SCHEMA)
    return ingest.Feeds(lines.filter(income), lines.filter(~income), spark.createDataFrame([], PRICE_BARS_SCHEMA), info, basket)


def test_two_runs_leave_one_panel_and_tell_what_changed(spark, small_feeds, tmp_path):
    moments = [F.lit(m).cast("timestamp") for m in ("2020-11-01", "2021-01-01")]
    rows = job.exception_run_changes(spark, small_feeds, *moments, str(tmp_path)).collect()
    negative = {(r.ticker, r.quarter): (r.previous_flags, r.current_flags, r.status) for r in rows if r.exception_type == "NEGATIVE_EQUITY_OR_REVENUE"}
    assert negative == {("A", "2020Q1"): (1, 0, "resolved"), ("A", "2020Q2"): (0, 1, "new"), ("B", "2020Q1"): (1, 0, "dropped")}
    stored = spark.table(job.PANEL_TABLE)
    assert {r.ticker for r in stored.collect()} == {"A"} and stored.count() == 3
    assert [spark.read.parquet(f"{tmp_path}/{run}/load_profile").first().asDict() for run in ("previous", "current")] == [{"rows": 6, "tickers": 2}, {"rows": 3, "tickers": 1}]
    same = job.exception_run_changes(spark, small_feeds, moments[1], moments[1], str(tmp_path / "again")).collect()
    assert {r.status for r in same} == {"open"}
