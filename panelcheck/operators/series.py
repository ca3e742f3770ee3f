"""Per-company series over a panel: growth, growth statistics and price runs.

A company's series is its rows with a non-NULL ticker, ordered by quarter text
(NULL quarters last) and then by tiebreak columns (``line_no`` by default).
Offsets count rows, not calendar quarters, so a gap or a repeated row shifts
the growth base.  Every window partitions by ticker, so one hash exchange on
ticker serves all of them, including the (ticker, quarter) and (ticker, run)
windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from panelcheck.functions.numeric import clean, ieee_div

DEFAULT_ORDER = ("line_no",)
_INF = float("inf")


def series_order(order_by: Sequence[str] = DEFAULT_ORDER) -> list[Column]:
    return [F.col("quarter").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in order_by]]


def series_window(order_by: Sequence[str] = DEFAULT_ORDER):
    return Window.partitionBy("ticker").orderBy(*series_order(order_by))


def running_window(order_by: Sequence[str] = DEFAULT_ORDER):
    return series_window(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def company_window():
    return Window.partitionBy("ticker")


def latest_lines(panel: DataFrame) -> DataFrame:
    """The highest line_no of each (ticker, quarter); rows without either key are left out."""
    keyed = panel.filter(F.col("ticker").isNotNull() & F.col("quarter").isNotNull())
    best = keyed.groupBy("ticker", "quarter").agg(F.max_by(F.struct(*panel.columns), F.col("line_no")).alias("_r"))
    return best.select("_r.*")


def with_growth(
    df: DataFrame,
    order_by: Sequence[str] = DEFAULT_ORDER,
    periods: int = 4,
    fill_missing: bool = True,
    filled_col: str = "revenue_filled",
    yoy_col: str = "revenue_yoy",
) -> DataFrame:
    """Adds the forward-filled revenue and its growth over ``periods`` rows."""
    has_key = F.col("ticker").isNotNull()
    if fill_missing:
        filled = F.last(clean("revenue_mm"), ignorenulls=True).over(running_window(order_by))
    else:
        filled = clean("revenue_mm")
    df = df.withColumn(filled_col, F.when(has_key, filled))
    base = F.lag(F.col(filled_col), periods).over(series_window(order_by))
    return df.withColumn(yoy_col, F.when(has_key, ieee_div(F.col(filled_col), base) - F.lit(1.0)))


def growth_stat_columns(yoy_col: str = "revenue_yoy") -> dict[str, Column]:
    """Per-company count, mean, sample deviation and infinity marker of the growth values."""
    g = company_window()
    yoy = F.col(yoy_col)
    return {
        "_n": F.count(yoy).over(g),
        "_mu": F.avg(yoy).over(g),
        "_sd": F.stddev_samp(yoy).over(g),
        "_has_inf": F.coalesce(F.max(F.abs(yoy) == F.lit(_INF)).over(g), F.lit(False)),
    }


def scored(n="_n", sd="_sd", has_inf="_has_inf") -> Column:
    """The outlier test can score the company: at least 4 values, none infinite, a positive deviation."""
    sd = F.col(sd)
    return (
        F.col("ticker").isNotNull()
        & (F.col(n) >= 4)
        & ~F.col(has_inf)
        & sd.isNotNull()
        & ~F.isnan(sd)
        & (sd > 0)
    )


def with_price_runs(
    df: DataFrame,
    order_by: Sequence[str] = DEFAULT_ORDER,
    price: str = "quarter_end_price",
    run_col: str = "run_no",
    length_col: str = "run_length",
) -> DataFrame:
    """Numbers runs of exactly equal consecutive prices and gives each row its run length.

    A row continues a run when its price equals the previous row's, both
    non-missing; NULL or NaN starts a new run; quarter gaps do not break runs.
    """
    p = clean(price)
    prev = F.lag(p).over(series_window(order_by))
    continues = F.coalesce(p == prev, F.lit(False))
    df = df.withColumn(
        run_col,
        F.when(
            F.col("ticker").isNotNull(),
            F.sum(F.when(continues, 0).otherwise(1)).over(running_window(order_by)),
        ).cast("bigint"),
    )
    return df.withColumn(
        length_col,
        F.when(F.col("ticker").isNotNull(), F.count(F.lit(1)).over(Window.partitionBy("ticker", run_col))),
    )


def yoy_growth(panel: DataFrame, order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Each row's revenue growth over four rows of its company's series (non-NULL tickers only)."""
    from panelcheck.operators.rules import series_columns

    out = series_columns(panel, order_by=order_by)
    keys = [c for c in ("line_no",) if c in panel.columns]
    return out.select(*keys, "ticker", "quarter", F.col("_filled").alias("revenue_filled"), "revenue_yoy")


def yoy_stats(panel: DataFrame, order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Per company: count, mean and sample deviation of its growth values, and whether the rule can score it.

    The statistics are an ordinary aggregation, so Spark combines them
    map-side before the shuffle.
    """
    g = yoy_growth(panel, order_by)
    yoy = F.col("revenue_yoy")
    agg = g.groupBy("ticker").agg(
        F.count(yoy).alias("n"),
        F.avg(yoy).alias("_mu"),
        F.stddev_samp(yoy).alias("_sd"),
        F.coalesce(F.max(F.abs(yoy) == F.lit(_INF)), F.lit(False)).alias("_has_inf"),
    )
    ok = ~F.col("_has_inf") & (F.col("n") > 0)
    return agg.select(
        "ticker",
        F.col("n").cast("bigint").alias("n"),
        F.when(ok, F.col("_mu")).alias("mu"),
        F.when(ok & (F.col("n") >= 2), F.col("_sd")).alias("sd"),
        ((F.col("n") >= 4) & ok & F.coalesce(F.col("_sd") > 0, F.lit(False))).alias("scored"),
    )


def price_runs(panel: DataFrame, order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Runs of equal consecutive quarter-end prices per company, with each row's run length."""
    from panelcheck.operators.rules import series_columns

    out = series_columns(panel, order_by=order_by)
    return out.select(
        *[c for c in ("line_no",) if c in panel.columns],
        "ticker",
        "quarter",
        "quarter_end_price",
        F.col("_run").cast("bigint").alias("run_no"),
        F.col("_run_length").cast("bigint").alias("run_length"),
    )
