"""Panel-level quality checks and rule calibration.

Key problems, spelling variants and calendar gaps explain why company series
split or shift; growth quantiles, the threshold sweep and the iterated outlier
test help pick and sanity-check rule thresholds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, functions as F

from panelcheck.session import shared_dir
from panelcheck.functions.text import quarter_index, quarter_of_index, well_formed_quarter
from panelcheck.operators.rules import (
    eps_columns,
    eps_diff_column,
    series_columns,
    yoy_predicate,
)
from panelcheck.operators.series import (
    DEFAULT_ORDER,
    series_window,
    yoy_growth,
    with_growth,
)

_INF = float("inf")


def panel_key_validation(panel: DataFrame) -> DataFrame:
    """Panel lines whose ticker or quarter is missing or malformed, with the first problem found."""
    t, q = F.col("ticker"), F.col("quarter")
    bad_ticker = t.rlike(r"(?U)^\s|\s$") | (t != F.upper(t))
    problem = (
        F.when(t.isNull(), F.lit("null_ticker"))
        .when(q.isNull(), F.lit("null_quarter"))
        .when(bad_ticker, F.lit("ticker_format"))
        .when(~well_formed_quarter(q), F.lit("quarter_format"))
    )
    return panel.select("line_no", "ticker", "quarter", problem.alias("problem")).filter(F.col("problem").isNotNull())


def canonical_ticker(c="ticker"):
    return F.upper(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def ticker_variants(panel: DataFrame) -> DataFrame:
    """Canonical tickers (trimmed, upper-cased) reached by two or more distinct spellings."""
    per = panel.filter(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.count(F.lit(1)).alias("_rows"))
    per = per.withColumn("canonical", canonical_ticker())
    out = per.groupBy("canonical").agg(
        F.sort_array(F.collect_list("ticker")).alias("variants"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("_spellings"),
    )
    return out.filter(F.col("_spellings") >= 2).select("canonical", "variants", "rows")


def quarter_gaps(panel: DataFrame) -> DataFrame:
    """Calendar quarters missing between each company's first and last well-formed quarter."""
    rows = panel.filter(F.col("ticker").isNotNull() & well_formed_quarter("quarter"))
    per_q = rows.groupBy("ticker", "quarter").agg(F.count(F.lit(1)).alias("_n"))
    per = per_q.groupBy("ticker").agg(
        F.min("quarter").alias("first_quarter"),
        F.max("quarter").alias("last_quarter"),
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_quarters"),
        F.collect_list("quarter").alias("_present"),
    )
    span = F.transform(
        F.sequence(quarter_index("first_quarter"), quarter_index("last_quarter")), lambda i: quarter_of_index(i)
    )
    missing = F.array_except(span, F.col("_present"))
    return per.select(
        "ticker",
        "first_quarter",
        "last_quarter",
        "rows",
        "distinct_quarters",
        missing.alias("missing_quarters"),
        F.size(missing).cast("bigint").alias("gap_count"),
    )


def approx_distinct_tickers(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL tickers per table."""
    parts = [
        df.agg(F.approx_count_distinct("ticker", rsd).cast("double").alias("tickers_estimate")).select(
            F.lit(name).alias("table_name"), "tickers_estimate"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def yoy_growth_quantiles(
    panel: DataFrame,
    probabilities: Sequence[float] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
    accuracy: int = 10000,
    order_by: Sequence[str] = DEFAULT_ORDER,
) -> DataFrame:
    """Approximate percentiles (rank error 1/accuracy) of all finite growth values, pooled."""
    g = yoy_growth(panel, order_by)
    y = F.col("revenue_yoy")
    vals = g.filter(y.isNotNull() & (F.abs(y) != F.lit(_INF)))
    ps = list(probabilities)
    agg = vals.agg(
        F.percentile_approx(y, ps, accuracy).alias("_q"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
    )
    quantiles = F.coalesce(F.col("_q"), F.array_repeat(F.lit(None).cast("double"), len(ps)))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), quantiles.alias("growth"))
    return agg.select(F.inline(pairs), "n").select("p", "growth", "n")


def yoy_outlier_base_check(panel: DataFrame, k: float = 3.0, order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Each growth outlier with its base row four positions back, and whether the base growth was itself unusually low.

    The base row's values are lags in the window that the growth comes from.
    """
    base = {"base_line_no": "line_no", "base_quarter": "quarter", "base_revenue": "_filled", "base_yoy": "revenue_yoy"}
    x = series_columns(panel, order_by=order_by)
    x = x.withColumns({name: F.lag(col, 4).over(series_window(order_by)) for name, col in base.items()})
    low = F.coalesce(F.col("base_yoy") < F.col("_mu") - F.lit(float(k)) * F.col("_sd"), F.lit(False))
    return x.filter(yoy_predicate(k)).select("line_no", "ticker", "quarter", "revenue_yoy", *base, low.alias("low_base"))


def yoy_outlier_iterated(panel: DataFrame, k: float = 3.0, order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Repeats the growth outlier test on the values not yet flagged until a round flags nothing.

    Each round is one windowed pass over the remaining growth values (the
    statistics are the same window aggregates as the single-pass rule, so
    round 1 equals it exactly); the loop ends when a round adds no flag, and
    each round's state is checkpointed to the shared folder so lineage stays
    one round deep.
    """
    shared_dir(panel.sparkSession)
    g = with_growth(panel.filter(F.col("ticker").isNotNull()), order_by)
    state = g.select("line_no", "ticker", "quarter", "revenue_yoy", F.lit(None).cast("bigint").alias("flag_round"))
    state = state.checkpoint()
    rnd = 0
    while True:
        rnd += 1
        live = F.col("flag_round").isNull() & F.col("revenue_yoy").isNotNull()
        vals = F.when(live, F.col("revenue_yoy"))
        c = Window.partitionBy("ticker")
        stats = state.withColumns(
            {
                "_n": F.count(vals).over(c),
                "_mu": F.avg(vals).over(c),
                "_sd": F.stddev_samp(vals).over(c),
                "_has_inf": F.coalesce(F.max(F.abs(vals) == F.lit(_INF)).over(c), F.lit(False)),
            }
        )
        hit = live & yoy_predicate(k)
        nxt = stats.select(
            "line_no", "ticker", "quarter", "revenue_yoy",
            F.when(hit, F.lit(rnd).cast("bigint")).otherwise(F.col("flag_round")).alias("flag_round"),
        ).checkpoint()
        added = nxt.filter(F.col("flag_round") == rnd).limit(1).count()
        state = nxt
        if added == 0:
            break
    return state.filter(F.col("flag_round").isNotNull())


def rule_threshold_sweep(
    panel: DataFrame,
    ks: Sequence[float] = (2.0, 2.5, 3.0, 3.5, 4.0),
    ms: Sequence[int] = (2, 3, 4, 5, 6),
    ts: Sequence[float] = (0.01, 0.02, 0.05, 0.10, 0.25),
    order_by: Sequence[str] = DEFAULT_ORDER,
) -> DataFrame:
    """Flag counts of the three tunable rules over a grid of thresholds.

    Growth and stale-price counts come from one series pass over the rows
    with a ticker (stale flags are one per (ticker, quarter) holding a row of
    a long enough run, so they are counted from the longest run per key);
    EPS counts, which ignore keys, come from one map-side aggregation.
    """
    x = series_columns(panel, order_by=order_by)
    series_counts = [("YOY_GROWTH_OUTLIER", float(k), F.count_if(yoy_predicate(k))) for k in ks]
    # a stale flag exists for each (ticker, quarter) holding a row of a long enough run
    keys = x.groupBy("ticker", "quarter").agg(F.max("_run_length").alias("_longest"))
    stale_counts = [("STALE_PRICE_FEED", float(m), F.count_if(F.col("_longest") >= F.lit(max(int(m), 2)))) for m in ms]
    eps = panel.withColumns(eps_columns()).withColumn("eps_diff_pct", eps_diff_column())
    eps_counts = [
        ("EPS_RECONCILIATION_MISMATCH", float(t), F.count_if(F.coalesce(F.col("eps_diff_pct") > F.lit(t), F.lit(False))))
        for t in ts
    ]
    out = _count_rows(x, series_counts).unionByName(_count_rows(keys, stale_counts))
    return out.unionByName(_count_rows(eps, eps_counts))


def _count_rows(df: DataFrame, counts) -> DataFrame:
    """One aggregation computing every count, returned as (exception_type, threshold, flags) rows."""
    row = df.agg(*[c.cast("bigint").alias(f"_c{i}") for i, (_, _, c) in enumerate(counts)])
    grid = F.array(
        *[
            F.struct(F.lit(label).alias("exception_type"), F.lit(th).alias("threshold"), F.col(f"_c{i}").alias("flags"))
            for i, (label, th, _) in enumerate(counts)
        ]
    )
    return row.select(F.inline(grid))


__all__ = [
    "approx_distinct_tickers",
    "canonical_ticker",
    "panel_key_validation",
    "quarter_gaps",
    "rule_threshold_sweep",
    "ticker_variants",
    "yoy_growth_quantiles",
    "yoy_outlier_base_check",
    "yoy_outlier_iterated",
]
