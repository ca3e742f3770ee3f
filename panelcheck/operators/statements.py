"""Long-format statement lines: validation, pivots and delivery profiles.

Statement feeds arrive as one row per (ticker, period end, item) with the
value as raw text and a delivery time.  Items are picked by exact name; for
each item the latest delivery wins, ties going to the largest parsed value.
All pivots are one ``groupBy`` with conditional ``max_by`` per item, so the
whole pivot is one shuffle with map-side partial aggregation.  The struct
ordering (delivery time, then value) makes Spark use a sort-based aggregate;
it still combines each task's lines to one row per period before the
shuffle, where a fixed-width two-level hash aggregation would have to
shuffle every line first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from panelcheck.functions.text import is_bad_number, parse_number, quarter_label as quarter_label_of
from panelcheck.schema import USED_ITEMS

INCOME_PIVOT = {
    "Total Revenue": "revenue",
    "Net Income": "net_income",
    "Diluted EPS": "diluted_eps",
    "Basic EPS": "basic_eps",
}
BALANCE_PIVOT = {"Stockholders Equity": "total_equity", "Total Assets": "total_assets"}


def _latest_value(item: str) -> Column:
    """The parsed value of ``item`` from its latest delivery; ties take the largest value, missing last."""
    p = F.col("_parsed")
    order = F.when(F.col("item") == F.lit(item), F.struct(F.col("received_at"), p.isNotNull(), p))
    return F.max_by(p, order)


def statement_pivot(lines: DataFrame, items: dict[str, str]) -> DataFrame:
    """One row per (ticker, period_end) with one column per named item."""
    x = lines.withColumn("_parsed", parse_number("value"))
    return x.groupBy("ticker", "period_end").agg(*[_latest_value(i).alias(c) for i, c in items.items()])


def income_statement_pivot(income: DataFrame) -> DataFrame:
    """Revenue, net income and both EPS figures per (ticker, period_end), plus whether the company ever reports diluted EPS.

    The company-level flag is a window over the already aggregated periods,
    so its shuffle carries one row per period, not per line.
    """
    x = income.withColumn("_parsed", parse_number("value"))
    per = x.groupBy("ticker", "period_end").agg(
        *[_latest_value(i).alias(c) for i, c in INCOME_PIVOT.items()],
        F.max(F.col("item") == F.lit("Diluted EPS")).alias("_diluted_here"),
    )
    has = F.coalesce(F.max("_diluted_here").over(Window.partitionBy("ticker")), F.lit(False))
    return per.withColumn("has_diluted", has).drop("_diluted_here")


def balance_sheet_pivot(balance: DataFrame) -> DataFrame:
    """Equity and total assets per (ticker, period_end)."""
    return statement_pivot(balance, BALANCE_PIVOT)


def with_eps_fallback(pivot: DataFrame) -> DataFrame:
    """Adds eps_reported and used_basic: diluted EPS, or basic when the company never reports diluted or reports 0.

    A missing diluted value in a company that does report diluted stays
    missing; only an exact zero falls back.
    """
    zero = F.coalesce(F.col("diluted_eps") == 0, F.lit(False))
    used_basic = ~F.col("has_diluted") | zero
    eps = F.when(used_basic, F.col("basic_eps")).otherwise(F.col("diluted_eps"))
    return pivot.withColumns({"eps_reported": eps, "used_basic": used_basic})


def eps_fallback(income: DataFrame) -> DataFrame:
    return with_eps_fallback(income_statement_pivot(income)).select("ticker", "period_end", "eps_reported", "used_basic")


def join_balance_sheet(income: DataFrame, balance: DataFrame) -> DataFrame:
    """Income periods with equity and assets from the balance sheet of exactly the same period end.

    Both pivots are hash-partitioned on (ticker, period_end), so the left
    join adds no shuffle of its own.
    """
    inc = statement_pivot(income, {"Total Revenue": "revenue", "Net Income": "net_income"})
    bal = balance_sheet_pivot(balance)
    return inc.join(bal, ["ticker", "period_end"], "left").select(
        "ticker", "period_end", "revenue", "net_income", "total_equity", "total_assets"
    )


def quarter_label(income: DataFrame) -> DataFrame:
    """Calendar quarter of each statement period end, marking companies with two period ends in one quarter."""
    periods = income.select("ticker", "period_end").distinct().withColumn("quarter", quarter_label_of("period_end"))
    n = F.count(F.lit(1)).over(Window.partitionBy("ticker", "quarter"))
    return periods.withColumn("shared_label", n > 1)


def tagged_lines(income: DataFrame, balance: DataFrame) -> DataFrame:
    """Both statement feeds in one frame, tagged with the feed name."""
    return income.withColumn("feed", F.lit("income_items")).unionByName(
        balance.withColumn("feed", F.lit("balance_items"))
    )


def quarantine_bad_feed_values(income: DataFrame, balance: DataFrame) -> DataFrame:
    """Every statement row whose value text is neither NULL, 'NaN' nor a number, once per occurrence."""
    lines = tagged_lines(income, balance).filter(is_bad_number("value"))
    return lines.select(
        "feed",
        "ticker",
        "period_end",
        "item",
        "value",
        "received_at",
        F.coalesce(F.col("item").isin(USED_ITEMS), F.lit(False)).alias("used_item"),
    )


def statement_restatements(income: DataFrame, balance: DataFrame) -> DataFrame:
    """Statement lines delivered with at least two distinct parsed values, with the first and latest value."""
    lines = tagged_lines(income, balance).withColumn("_parsed", parse_number("value"))
    lines = lines.filter(F.col("_parsed").isNotNull())
    p, at = F.col("_parsed"), F.col("received_at")
    agg = lines.groupBy("feed", "ticker", "period_end", "item").agg(
        F.count_distinct(p).cast("bigint").alias("n_values"),
        F.min_by(p, F.struct(at, p)).alias("first_value"),
        F.max_by(p, F.struct(at, p)).alias("last_value"),
        F.min(at).alias("first_received_at"),
        F.max(at).alias("last_received_at"),
    )
    return agg.filter(F.col("n_values") >= 2)


def filing_lag_profile(income: DataFrame, late_days: float = 90.0) -> DataFrame:
    """Per company: days from each period end (00:00 UTC) to its first statement delivery."""
    first = income.groupBy("ticker", "period_end").agg(F.min("received_at").alias("_first"))
    lag = (F.unix_micros("_first") / F.lit(1e6) - F.unix_date("period_end").cast("double") * F.lit(86400.0)) / F.lit(
        86400.0
    )
    first = first.withColumn("_lag", lag)
    return first.groupBy("ticker").agg(
        F.count(F.lit(1)).cast("bigint").alias("periods"),
        F.min("_lag").alias("min_lag_days"),
        F.avg("_lag").alias("avg_lag_days"),
        F.max("_lag").alias("max_lag_days"),
        F.count_if(F.col("_lag") > F.lit(float(late_days))).cast("bigint").alias("late_periods"),
    )


def balance_period_mismatch(income: DataFrame, balance: DataFrame) -> DataFrame:
    """Income periods without a balance sheet on the same date, with the nearest balance period end.

    Income periods and balance period ends of a company are merged into one
    date-ordered series; the nearest earlier and later balance dates come
    from running ``last``/``first`` windows, so no period is paired with every
    balance date.
    """
    inc = income.select("ticker", "period_end").distinct()
    bal = balance.select("ticker", "period_end").distinct()
    unmatched = inc.join(bal, ["ticker", "period_end"], "left_anti")
    series = unmatched.select("ticker", F.col("period_end").alias("_d"), F.lit(1).alias("_side")).unionByName(
        bal.select("ticker", F.col("period_end").alias("_d"), F.lit(0).alias("_side"))
    )
    bal_date = F.when(F.col("_side") == 0, F.col("_d"))
    w = Window.partitionBy("ticker").orderBy("_d", "_side")
    before = F.last(bal_date, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first(bal_date, ignorenulls=True).over(w.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    series = series.withColumns({"_before": before, "_after": after}).filter(F.col("_side") == 1)
    d_before = F.datediff(F.col("_d"), F.col("_before"))
    d_after = F.datediff(F.col("_after"), F.col("_d"))
    nearest = (
        F.when(F.col("_before").isNull(), F.col("_after"))
        .when(F.col("_after").isNull(), F.col("_before"))
        .when(d_after < d_before, F.col("_after"))
        .otherwise(F.col("_before"))
    )
    return series.select(
        "ticker",
        F.col("_d").alias("period_end"),
        nearest.alias("nearest_balance_end"),
        F.datediff(nearest, F.col("_d")).cast("bigint").alias("days_off"),
    )
