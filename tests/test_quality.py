"""Queries without an exact SQL statement: estimates, quantiles, iterated tests, statistics and the triage model."""

import math
import statistics
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from panelcheck.operators import quality, rules, series, statements, triage
from panelcheck.plans import queries
from panelcheck.sources.tables import read_table

SCALES = ["sf0.01", "odd"]
INF = float("inf")


def growth_values(spark, folder):
    """(ticker, line_no, growth) from the panel's growth query, growth missing as None."""
    return [(r.ticker, r.line_no, r.revenue_yoy) for r in series.yoy_growth(read_table(spark, folder, "quarter_panel")).collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_ticker_estimates_within_five_percent(spark, data_dir, scale):
    folder = str(data_dir / scale)
    got = {r.table_name: r.tickers_estimate for r in queries.approx_distinct_tickers(spark, folder).collect()}
    assert len(got) == 6
    for name, est in got.items():
        exact = read_table(spark, folder, name).select(F.count_distinct("ticker")).first()[0]
        assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_growth_quantiles_have_bounded_rank_error(spark, data_dir, scale):
    folder = str(data_dir / scale)
    values = sorted(g for _, _, g in growth_values(spark, folder) if g is not None and abs(g) != INF)
    n = len(values)
    out = sorted(queries.yoy_growth_quantiles(spark, folder).collect(), key=lambda r: r.p)
    assert [r.p for r in out] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    assert all(r.n == n for r in out)
    assert [r.growth for r in out] == sorted(r.growth for r in out)
    for r in out:
        rank = sum(1 for v in values if v <= r.growth)
        assert r.growth in values
        assert abs(rank - r.p * n) <= 0.01 * n + 1


def brute_iterated(values, k=3.0):
    """ticker -> {line_no: round} by repeating the outlier test on the unflagged values."""
    by = defaultdict(dict)
    for t, line, g in values:
        if g is not None:
            by[t][line] = g
    out = {}
    for t, vals in by.items():
        live = dict(vals)
        rnd = 0
        while True:
            rnd += 1
            xs = list(live.values())
            if len(xs) < 4 or any(abs(x) == INF for x in xs):
                break
            mu, sd = statistics.fmean(xs), statistics.stdev(xs)
            if sd == 0:
                break
            hit = [line for line, g in live.items() if abs(g - mu) > k * sd]
            if not hit:
                break
            for line in hit:
                out[line] = rnd
                del live[line]
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_iterated_outliers_match_direct_loop_and_round_one_is_the_rule(spark, data_dir, scale):
    folder = str(data_dir / scale)
    got = {r.line_no: r.flag_round for r in queries.yoy_outlier_iterated(spark, folder).collect()}
    assert got == brute_iterated(growth_values(spark, folder))
    rule_rows = {r.line_no for r in queries.rule_yoy_outlier(spark, folder).collect()}
    assert {line for line, rnd in got.items() if rnd == 1} == rule_rows


@pytest.mark.parametrize("scale", SCALES)
def test_growth_statistics_match_python(spark, data_dir, scale):
    folder = str(data_dir / scale)
    by = defaultdict(list)
    tickers = set()
    for t, _, g in growth_values(spark, folder):
        tickers.add(t)
        if g is not None:
            by[t].append(g)
    got = {r.ticker: r for r in queries.yoy_stats(spark, folder).collect()}
    assert set(got) == tickers
    for t in tickers:
        xs, r = by[t], got[t]
        assert r.n == len(xs)
        finite = xs and not any(abs(x) == INF for x in xs)
        if not finite:
            assert r.mu is None and r.sd is None and not r.scored
            continue
        assert math.isclose(r.mu, statistics.fmean(xs), rel_tol=1e-9, abs_tol=1e-12)
        if len(xs) >= 2:
            assert math.isclose(r.sd, statistics.stdev(xs), rel_tol=1e-9, abs_tol=1e-12)
        else:
            assert r.sd is None
        assert r.scored == (len(xs) >= 4 and r.sd is not None and r.sd > 0)


@pytest.mark.parametrize("scale", SCALES)
def test_filing_lag_matches_python(spark, data_dir, scale):
    folder = str(data_dir / scale)
    first = {}
    for r in read_table(spark, folder, "income_items").collect():
        key = (r.ticker, r.period_end)
        first[key] = min(first.get(key, r.received_at), r.received_at)
    lags = defaultdict(list)
    for (t, d), at in first.items():
        start = datetime(d.year, d.month, d.day)
        lags[t].append((at - start).total_seconds() / 86400)
    got = {r.ticker: r for r in statements.filing_lag_profile(read_table(spark, folder, "income_items")).collect()}
    assert set(got) == set(lags)
    for t, xs in lags.items():
        r = got[t]
        assert r.periods == len(xs) and r.late_periods == sum(1 for x in xs if x > 90)
        assert math.isclose(r.min_lag_days, min(xs)) and math.isclose(r.max_lag_days, max(xs))
        assert math.isclose(r.avg_lag_days, statistics.fmean(xs))


def test_triage_model_beats_the_base_rate_on_held_out_reviews(spark):
    from pyspark.ml.functions import vector_to_array

    # made-up reviewed flags: large EPS gaps are data errors, small ones genuine, plus label noise
    rows = []
    for i in range(400):
        big = i % 2 == 0
        diff = 5.0 + (i % 7) if big else 0.03 + (i % 5) * 0.01
        label = 1.0 if big else 0.0
        if i % 23 == 0:
            label = 1.0 - label
        rows.append(("T%03d" % i, "2020Q1", "EPS_RECONCILIATION_MISMATCH", "data_error" if label else "genuine_event", label, diff))
    df = spark.createDataFrame(rows, "ticker string, quarter string, exception_type string, verdict string, label double, d double")
    feats = df.select(
        "ticker", "quarter", "exception_type", "verdict", "label",
        F.log1p("d").alias("_log_eps_diff"), F.lit(0.0).alias("_log_yoy"), F.lit(0.0).alias("_missing"), F.lit(1.0).alias("_copies"),
    )
    held_out = F.substring("ticker", 2, 3).cast("int") % 5 == 0
    train, test = feats.filter(~held_out), feats.filter(held_out)
    model = triage.triage_pipeline().fit(train)
    scored = model.transform(test).withColumn("p", vector_to_array("probability")[1])
    acc = scored.select(F.avg(((F.col("p") > 0.5).cast("double") == F.col("label")).cast("double"))).first()[0]
    base = max(test.select(F.avg("label")).first()[0], 1 - test.select(F.avg("label")).first()[0])
    assert acc >= 0.9 > base


def test_triage_scores_every_flag(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    out = queries.flag_triage_model(spark, folder)
    assert out.count() == rules.exception_report(read_table(spark, folder, "quarter_panel")).count()
    assert out.filter(F.col("p_data_error").isNull() | (F.col("p_data_error") < 0) | (F.col("p_data_error") > 1)).count() == 0


def test_custom_rule_adds_its_flags_to_the_report(spark, data_dir):
    folder = str(data_dir / "odd")
    p = read_table(spark, folder, "quarter_panel")
    base = rules.exception_report(p)
    extra = rules.rule_assets_below_equity(p).select("ticker", "quarter", "exception_type", "reason")
    got = queries.custom_rule(spark, folder)
    assert got.exceptAll(base.unionByName(extra)).count() == 0
    assert base.unionByName(extra).exceptAll(got).count() == 0


def test_threshold_sweep_never_rises_with_threshold(spark, data_dir):
    out = queries.rule_threshold_sweep(spark, str(data_dir / "sf0.01")).collect()
    by = defaultdict(list)
    for r in out:
        by[r.exception_type].append((r.threshold, r.flags))
    assert len(out) == 15
    for pairs in by.values():
        flags = [f for _, f in sorted(pairs)]
        assert flags == sorted(flags, reverse=True)


def test_key_validation_and_variants_on_made_up_rows(spark):
    from panelcheck.schema import PANEL_SCHEMA

    # made-up keys for the test: malformed quarters, blanks and lower case
    keys = [(1, None, "2020Q1"), (2, "AB", None), (3, " AB", "2020Q1"), (4, "ab", "2020Q1"), (5, "AB", "2020-Q1"), (6, "AB", "2020Q5"), (7, "AB", "2020Q2")]
    p = spark.createDataFrame([(n, t, q, *[1.0] * 7) for n, t, q in keys], PANEL_SCHEMA)
    got = {r.line_no: r.problem for r in quality.panel_key_validation(p).collect()}
    assert got == {1: "null_ticker", 2: "null_quarter", 3: "ticker_format", 4: "ticker_format", 5: "quarter_format", 6: "quarter_format"}
    v = quality.ticker_variants(p).collect()
    assert [(r.canonical, r.variants, r.rows) for r in v] == [("AB", [" AB", "AB", "ab"], 6)]


def test_quarter_gaps_list_missing_quarters(spark):
    from panelcheck.schema import PANEL_SCHEMA

    qs = ["2019Q4", "2020Q3", "2020Q3", "bad"]
    p = spark.createDataFrame([(i, "X", q, *[1.0] * 7) for i, q in enumerate(qs)], PANEL_SCHEMA)
    r = quality.quarter_gaps(p).first()
    assert (r.first_quarter, r.last_quarter, r.rows, r.distinct_quarters) == ("2019Q4", "2020Q3", 3, 2)
    assert r.missing_quarters == ["2020Q1", "2020Q2"] and r.gap_count == 2


def test_statement_parsing_rules(spark):
    from panelcheck.schema import STATEMENT_SCHEMA

    at = datetime(2020, 5, 1, tzinfo=timezone.utc)
    # made-up vendor values for the test, including text that must not parse
    values = [" 12.5 ", "-3e2", "1,000", "N/A", "--", "NaN", None, "+.5", "7."]
    rows = [("X", datetime(2020, 3, 31).date(), "Total Revenue", v, at) for v in values]
    df = spark.createDataFrame(rows, STATEMENT_SCHEMA)
    bad = sorted(r.value for r in statements.quarantine_bad_feed_values(df, df.limit(0)).collect())
    assert bad == ["--", "1,000", "N/A"]


def test_ingest_can_round_delivered_values(spark, data_dir):
    from panelcheck.plans import ingest

    f = queries.feeds(spark, str(data_dir / "sf0.01"))
    exact = ingest.ingest_feeds_to_panel(f, queries.default_as_of()).panel
    rounded = ingest.ingest_feeds_to_panel(f, queries.default_as_of(), round_values=True).panel
    a = {(r.ticker, r.period_end): r for r in exact.collect()}
    b = {(r.ticker, r.period_end): r for r in rounded.collect()}
    assert a.keys() == b.keys()
    for k, r in a.items():
        if r.revenue_mm is not None:
            assert abs(b[k].revenue_mm - r.revenue_mm) <= 0.005 + 1e-9
            assert round(b[k].revenue_mm, 2) == b[k].revenue_mm
        if r.eps_reported is not None:
            assert abs(b[k].eps_reported - r.eps_reported) <= 0.00005 + 1e-12
