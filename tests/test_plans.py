"""Physical plans keep the shapes the jobs rely on at scale."""

import re

import pytest

from panelcheck.plans import queries


def formatted(spark, df) -> str:
    df.write.format("noop").mode("overwrite").save()
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def executed(spark, df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["asof_price", "price_cross_check", "inject_override", "inject_freeze", "apply_fault_edits", "planted_fault_recall",
     "balance_period_mismatch", "exception_report", "ingest_status"],
)
def test_no_pairwise_joins(spark, data_dir, name):
    plan = formatted(spark, getattr(queries, name)(spark, str(data_dir / "sf0.01")))
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_bars_are_reduced_per_day_before_the_asof_window(spark, data_dir):
    df = queries.asof_price(spark, str(data_dir / "sf0.01"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # a partial aggregate keyed by day feeds the shuffle, and the window sees only days and periods
    assert re.search(r"(Sort|Hash)Aggregate\(keys?=\[ticker#\d+, _day#\d+\], functions=\[partial_max", plan), plan
    windows = [l for l in plan.splitlines() if "Window [" in l]
    assert windows and all("bar_ts" not in l for l in windows)


def test_bar_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    from panelcheck.plans import ingest

    f = queries.feeds(spark, str(data_dir / "sf0.01"))
    plan = formatted(spark, ingest.ingest_feeds_to_panel(f, queries.default_as_of()).panel)
    bar_scans = [b for b in plan.split("\n\n") if "Scan parquet" in b and "price_bars" in b]
    assert bar_scans
    for b in bar_scans:
        assert "bar_interval" not in b.split("ReadSchema:")[1]
        assert "GreaterThanOrEqual(bar_ts" in b


@pytest.mark.parametrize("name", ["stale_bar_runs", "bar_quality_profile"])
def test_no_hash_table_holds_single_bars(spark, data_dir, name):
    plan = executed(spark, getattr(queries, name)(spark, str(data_dir / "sf0.01")))
    assert not re.search(r"Aggregate\(keys?=\[[^\]]*(bar_ts|_run)#", plan), plan


@pytest.mark.parametrize("name", ["stale_flag_cross_check", "flag_explanations"])
def test_bars_of_unflagged_companies_leave_before_the_distinct_counts(spark, data_dir, name):
    plan = executed(spark, getattr(queries, name)(spark, str(data_dir / "sf0.01")))
    assert re.search(r"\[ticker#\d+\], \[ticker#\d+\], LeftSemi", plan), plan


def test_periods_are_not_gathered_by_their_first_item(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large for Spark to choose a broadcast itself
    try:
        plan = executed(spark, queries.statement_identities(spark, str(data_dir / "sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not re.search(r"hashpartitioning\(part_1#\d+, \d+\)", plan), plan
