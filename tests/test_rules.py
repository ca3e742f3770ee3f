"""The rules against a direct Python version on random panels, at their exact thresholds, and on the given tables."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from panelcheck.operators import rules
from panelcheck.schema import MEASURES, PANEL_SCHEMA, REQUIRED_FIELDS

NAN = float("nan")


def missing(v):
    return v is None or math.isnan(v)


def ratio(a, b):
    """a / b as IEEE arithmetic has it, with None for what is no number."""
    if missing(a) or missing(b) or (a == b == 0):
        return None
    return math.copysign(math.inf, a) if b == 0 else a / b


def series_flags(lines):
    """(line_no, type, reason) of growth outliers and frozen prices in one company's ordered lines."""
    filled, growth = [], []
    for line in lines:
        filled.append(line["revenue_mm"] if not missing(line["revenue_mm"]) else filled[-1] if filled else None)
        change = ratio(filled[-1], filled[-5]) if len(filled) > 4 else None
        growth.append(None if change is None else change - 1)
    known = [g for g in growth if g is not None]
    if len(known) >= 4 and not any(map(math.isinf, known)) and statistics.stdev(known) > 0:
        middle, deviation = statistics.fmean(known), statistics.stdev(known)
        for line, g in zip(lines, growth):
            if g is not None and abs(g - middle) > 3 * deviation:
                yield line["line_no"], "YOY_GROWTH_OUTLIER", f"Revenue YoY growth of {g:.1%} is a >3-std-dev outlier vs. this company's own history"
    told = set()
    for price, run in groupby(lines, key=lambda x: object() if missing(x["quarter_end_price"]) else x["quarter_end_price"]):
        run = list(run)
        for line in run if len(run) >= 3 else ():
            if line["quarter"] not in told:
                told.add(line["quarter"])
                yield line["line_no"], "STALE_PRICE_FEED", "Quarter-end price unchanged for >= 3 consecutive quarters — likely broken/stale data feed"


def direct_flags(lines):
    keys, companies = Counter((x["ticker"], x["quarter"]) for x in lines), defaultdict(list)
    for x in lines:
        if x["ticker"] is not None:
            companies[x["ticker"]].append(x)
        absent = [f for f in REQUIRED_FIELDS if missing(x[f])]
        if absent:
            yield x["line_no"], "MISSING_FIELD", f"Missing value(s) in: {absent}"
        if keys[x["ticker"], x["quarter"]] > 1:
            yield x["line_no"], "DUPLICATE_ROW", "Duplicate (ticker, quarter) record found in source data"
        below = [(name, x[c]) for name, c in (("total equity", "total_equity_mm"), ("revenue", "revenue_mm")) if not missing(x[c]) and x[c] < 0]
        if below:
            yield x["line_no"], "NEGATIVE_EQUITY_OR_REVENUE", f"Negative {below[0][0]} ({below[0][1]:.1f}mm)"
        eps = ratio(x["net_income_mm"], x["shares_out_mm"])
        off = None if eps is None or missing(x["eps_reported"]) else ratio(abs(x["eps_reported"] - eps), abs(eps))
        if off is not None and off > 0.02:
            yield x["line_no"], "EPS_RECONCILIATION_MISMATCH", f"Reported EPS {x['eps_reported']:.2f} vs. computed {eps:.2f} (net income / shares out) — {off:.1%} mismatch"
    for own in companies.values():
        yield from series_flags(sorted(own, key=lambda x: (x["quarter"] is None, x["quarter"] or "", x["line_no"])))


@pytest.mark.parametrize("seed", range(4))
def test_report_equals_a_direct_version(spark, seed):
    rng = random.Random(seed)
    lines = []
    for company in range(25):
        level, price = rng.uniform(10, 5000), rng.uniform(5, 90)
        for k in range(rng.randint(1, 30)):
            level *= rng.gauss(1.02, 0.01)
            price = price if rng.random() < 0.4 else rng.uniform(5, 90)
            income, shares = level * rng.uniform(-0.1, 0.3), rng.choice([50.0, 80.0, 0.0 if seed else 40.0])
            line = {
                "ticker": f"C{company}" if company else None,
                "quarter": None if rng.random() < 0.02 else f"{2015 + k // 4}Q{k % 4 + 1}",
                "revenue_mm": level * (40 if rng.random() < 0.02 else 1),
                "net_income_mm": income,
                "total_equity_mm": level * rng.choice([2, 3, -1, 2]),
                "total_assets_mm": level * 5,
                "shares_out_mm": shares,
                "eps_reported": income / (shares or 1.0) * rng.choice([1, 1.01, 1.05, -1, 100]),
                "quarter_end_price": price,
            }
            for measure in MEASURES:
                if rng.random() < 0.02:
                    line[measure] = rng.choice([None, NAN, 0.0])
            lines += [line] * rng.choice([1] * 20 + [2])
    lines = [x | {"line_no": n} for n, x in enumerate(rng.sample(lines, len(lines)))]
    panel = spark.createDataFrame([tuple(x[c] for c in PANEL_SCHEMA.names) for x in lines], PANEL_SCHEMA)
    got = rules.flag_details(panel).select("line_no", "exception_type", "reason").collect()
    assert Counter(map(tuple, got)) == Counter(direct_flags(lines))
    assert len({r.exception_type for r in got}) == 6


def prices(spark, values):
    """One company's quarters with these prices."""
    return spark.createDataFrame([(n, "P", f"{1990 + n}Q4", *[None] * 6, v) for n, v in enumerate(values)], PANEL_SCHEMA)


@pytest.mark.parametrize("least", [2, 3, 5])
def test_runs_count_from_exactly_the_given_length(spark, least):
    values = [7.0] * (least - 1) + [8.0] * least + [None] * least + [NAN] * least + [8.0]
    flagged = rules.rule_stale_price(prices(spark, values), min_consecutive=least).collect()
    assert sorted(r.line_no for r in flagged) == list(range(least - 1, 2 * least - 1))
    assert all(f">= {least} consecutive" in r.reason for r in flagged)


def test_a_difference_of_exactly_the_tolerance_passes(spark):
    eps = [5.0, math.nextafter(5.0, 6), 3.0, math.nextafter(3.0, 2), -4.0]
    lines = [(n, None, None, None, 8.0, None, None, 2.0, e, None) for n, e in enumerate(eps)]
    flagged = rules.rule_eps_reconciliation(spark.createDataFrame(lines, PANEL_SCHEMA), tolerance=0.25).collect()
    assert sorted(r.line_no for r in flagged) == [1, 3, 4]


def test_growth_of_exactly_k_deviations_passes(spark):
    revenue = [1.0] * 4 + [1.0, 2.0, 3.0, 2.0]  # growth 0, 1, 2, 1: mean 1, and 0 and 2 lie sqrt(3/2) deviations off
    panel = spark.createDataFrame([(n, "G", f"{2000 + n}Q1", v, *[None] * 6) for n, v in enumerate(revenue)], PANEL_SCHEMA)
    counts = [rules.rule_yoy_outlier(panel, std_threshold=k).count() for k in (1.22, 1.23)]
    assert counts == [2, 0]


def test_missing_revenue_is_carried_forward_unless_told_otherwise(spark):
    revenue = [3.0] * 20 + [None, 3.0, 3.0, 3.0, 90.0]
    panel = spark.createDataFrame([(n, "F", f"{2000 + n}Q1", v, *[None] * 6) for n, v in enumerate(revenue)], PANEL_SCHEMA)
    assert [r.line_no for r in rules.rule_yoy_outlier(panel).collect()] == [24]
    assert rules.rule_yoy_outlier(panel, fill_missing=False).collect() == []


def test_a_rule_of_the_user_adds_its_flags(spark, data_dir):
    from panelcheck.sources.tables import read_table

    def cheap(df):
        return df.filter("quarter_end_price < 3").withColumns({"exception_type": F.lit("CHEAP"), "reason": F.lit("below 3")})

    panel = read_table(spark, str(data_dir / "sf0.01"), "quarter_panel")
    more = rules.exception_report(panel, extra_rules=[cheap, rules.rule_assets_below_equity]).groupBy("exception_type").count().collect()
    counts = {r.exception_type: r["count"] for r in more}
    assert counts["CHEAP"] == panel.filter("quarter_end_price < 3").count() > 0
    assert sum(n for t, n in counts.items() if t not in ("CHEAP", "ASSETS_BELOW_EQUITY")) == rules.exception_report(panel).count()


def test_one_pass_report_equals_union_of_rules(spark, data_dir):
    from panelcheck.sources.tables import read_table

    for scale in ("sf0.01", "odd"):
        p = read_table(spark, str(data_dir / scale), "quarter_panel")
        one = rules.exception_report(p)
        union = rules.run_rules(p)
        assert one.exceptAll(union).count() == 0
        assert union.exceptAll(one).count() == 0


def test_report_ignores_row_order_and_partitioning(spark, data_dir):
    from panelcheck.sources.tables import read_table

    p = read_table(spark, str(data_dir / "sf0.01"), "quarter_panel")
    shuffled = p.repartition(7).orderBy("quarter_end_price")
    a, b = rules.exception_report(p), rules.exception_report(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_raising_thresholds_never_adds_flags(spark, data_dir):
    from panelcheck.sources.tables import read_table

    p = read_table(spark, str(data_dir / "sf0.01"), "quarter_panel")
    assert rules.rule_yoy_outlier(p, 4.0).count() <= rules.rule_yoy_outlier(p, 3.0).count()
    assert rules.rule_stale_price(p, 4).count() <= rules.rule_stale_price(p, 3).count()
    assert rules.rule_eps_reconciliation(p, 0.05).count() <= rules.rule_eps_reconciliation(p, 0.02).count()


def test_tickers_do_not_affect_each_other(spark, data_dir):
    from pyspark.sql import functions as F

    from panelcheck.sources.tables import read_table

    p = read_table(spark, str(data_dir / "sf0.01"), "quarter_panel")
    some = [r.ticker for r in p.select("ticker").distinct().dropna().orderBy("ticker").limit(5).collect()]
    alone = rules.exception_report(p.filter(F.col("ticker").isin(some)))
    full = rules.exception_report(p).filter(F.col("ticker").isin(some))
    assert alone.exceptAll(full).count() == 0 and full.exceptAll(alone).count() == 0


def formatted_plan(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_report_plan_shuffles_only_series_columns_and_runs_no_python(spark, data_dir):
    import re

    from panelcheck.sources.tables import read_table

    p = read_table(spark, str(data_dir / "sf0.01"), "quarter_panel")
    report = rules.exception_report(p)
    report.collect()
    plan = formatted_plan(spark, report)
    assert "Python" not in plan and "ArrowEval" not in plan
    blocks = [b.strip() for b in plan.split("\n\n") if b.strip()]
    by_ticker = [b for b in blocks if re.match(r"\(\d+\) Exchange", b) and re.search(r"hashpartitioning\(ticker#\d+, \d+\)", b)]
    assert by_ticker
    for b in by_ticker:
        inputs = b.splitlines()[1]
        assert "net_income_mm" not in inputs and "total_assets_mm" not in inputs and "eps_reported" not in inputs
    scans = [b for b in blocks if re.match(r"\(\d+\) Scan parquet", b)]
    assert any("PushedFilters: [IsNotNull(ticker)]" in b for b in scans)
    assert any("PushedFilters: [IsNull(ticker)]" in b for b in scans)


def test_building_a_report_starts_no_job(spark):
    spark.sparkContext.setJobGroup("report-plan", "jobs started while the report is planned")
    rules.exception_report(prices(spark, [1.0] * 9))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("report-plan")
