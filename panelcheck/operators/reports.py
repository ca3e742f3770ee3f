"""Summaries of a panel and its exception report.

Each summary is one aggregation with map-side partial aggregation.  Where a
summary must list clean companies too (the matrix), panel tickers and report
rows are unioned and aggregated together instead of joined, so there is no
extra join shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from panelcheck.operators.faults import edit_quarters
from panelcheck.schema import EXCEPTION_TYPES


def load_profile(panel: DataFrame) -> DataFrame:
    """Row count and exact distinct non-NULL tickers of a panel."""
    return panel.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("ticker").cast("bigint").alias("tickers"),
    )


def counts_by_type(report: DataFrame) -> DataFrame:
    """Flags per exception type, largest first; types without flags are absent."""
    counts = report.groupBy("exception_type").agg(F.count(F.lit(1)).cast("bigint").alias("flags"))
    # one row per label: the global window sees at most a handful of rows
    rank = F.row_number().over(Window.orderBy(F.desc("flags"), F.asc("exception_type")))
    return counts.withColumn("rank", rank.cast("bigint"))


def flagged_company_share(panel: DataFrame, report: DataFrame) -> DataFrame:
    """Percent of distinct panel companies with at least one flag (NULL on an empty panel)."""
    both = panel.select("ticker", F.lit(False).alias("_flag")).unionByName(
        report.select("ticker", F.lit(True).alias("_flag"))
    )
    out = both.agg(
        F.count_distinct(F.when(F.col("_flag"), F.col("ticker"))).cast("bigint").alias("flagged_tickers"),
        F.count_distinct(F.when(~F.col("_flag"), F.col("ticker"))).cast("bigint").alias("all_tickers"),
    )
    pct = F.when(
        F.col("all_tickers") > 0, F.lit(100.0) * F.col("flagged_tickers").cast("double") / F.col("all_tickers")
    )
    return out.withColumn("flagged_pct", pct)


def exception_matrix(panel: DataFrame, report: DataFrame, types: Sequence[str] | None = EXCEPTION_TYPES) -> DataFrame:
    """Company-by-type flag counts, zero-filled, one row per non-NULL panel ticker.

    ``types`` fixes the columns (all six labels, alphabetically, by default)
    so the schema does not depend on the data.
    """
    labels = sorted(types) if types is not None else sorted(
        r[0] for r in report.select("exception_type").distinct().collect()
    )
    both = panel.select("ticker", F.lit(None).cast("string").alias("exception_type")).unionByName(
        report.select("ticker", "exception_type")
    )
    both = both.filter(F.col("ticker").isNotNull())
    cells = [F.count_if(F.col("exception_type") == F.lit(t)).cast("bigint").alias(t) for t in labels]
    return both.groupBy("ticker").agg(*cells)


def flagged_tickers(report: DataFrame) -> DataFrame:
    return report.select("ticker").filter(F.col("ticker").isNotNull()).distinct()


def flagged_history(panel: DataFrame, report: DataFrame) -> DataFrame:
    """Every panel row of a company with at least one flag, all columns, repeats kept."""
    return panel.join(flagged_tickers(report), "ticker", "left_semi").select(*panel.columns)


def trend_series(panel: DataFrame, report: DataFrame, order_by: Sequence[str] = ("line_no",)) -> DataFrame:
    """Revenue and net income per panel row of flagged companies, with that quarter's flag types.

    The report is first reduced to one row per flagged company with its
    distinct (quarter, type) flags, so one join both picks the companies and
    brings their flags, and the report is computed once.  NULL quarters match
    NULL quarters.
    """
    flags = report.filter(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.sort_array(F.collect_set(F.struct("exception_type", "quarter"))).alias("_flags")
    )
    here = F.filter("_flags", lambda f: f["quarter"].eqNullSafe(F.col("quarter")))
    return panel.join(flags, "ticker").select(
        *[c for c in order_by if c in panel.columns],
        "ticker",
        "quarter",
        "revenue_mm",
        "net_income_mm",
        here["exception_type"].alias("flag_types"),
    )


def exceptions_by_quarter(report: DataFrame) -> DataFrame:
    """Flags and distinct flagged companies per (quarter, exception type)."""
    return report.groupBy("quarter", "exception_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("flags"),
        F.count_distinct("ticker").cast("bigint").alias("tickers"),
    )


def with_market(rows: DataFrame, basket: DataFrame) -> DataFrame:
    """Adds each ticker's listing market: its smallest basket market, else 'unknown'."""
    markets = basket.filter(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.min("market").alias("market"))
    return rows.join(markets, "ticker", "left").withColumn("market", F.coalesce(F.col("market"), F.lit("unknown")))


def exceptions_by_market(report: DataFrame, basket: DataFrame) -> DataFrame:
    """Flags per listing market and type; a ticker's market is its smallest basket market, else 'unknown'."""
    flagged = with_market(report, basket)
    return flagged.groupBy("market", "exception_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("flags"),
        F.count_distinct("ticker").cast("bigint").alias("tickers"),
    )


def top_flagged_companies(report: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` companies with most flags (ties by ticker), with their distinct flag types.

    ``orderBy().limit()`` plans as a distributed top-k, so only k rows per
    partition reach the final merge.
    """
    per = report.filter(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).cast("bigint").alias("flags"),
        F.count_distinct("exception_type").cast("bigint").alias("types"),
    )
    top = per.orderBy(F.desc("flags"), F.asc("ticker")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("flags"), F.asc("ticker"))).cast("bigint")
    return top.select(rank.alias("rank"), "ticker", "flags", "types")


def rule_precision_vs_reviews(report: DataFrame, reviews: DataFrame, types: Sequence[str] = EXCEPTION_TYPES) -> DataFrame:
    """Per rule: reviews, reviews matching a flag, data errors among them, unmatched reviews, precision."""
    keys = report.select("ticker", "quarter", "exception_type").distinct().withColumn("_flagged", F.lit(True))
    r = reviews.join(keys, ["ticker", "quarter", "exception_type"], "left").withColumn(
        "_flagged", F.coalesce(F.col("_flagged"), F.lit(False))
    )
    agg = r.groupBy("exception_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count_if(F.col("_flagged")).cast("bigint").alias("reviewed_flags"),
        F.count_if(F.col("_flagged") & (F.col("verdict") == "data_error")).cast("bigint").alias("data_errors"),
        F.count_if(~F.col("_flagged")).cast("bigint").alias("unflagged_reviews"),
    )
    spark = report.sparkSession
    labels = spark.createDataFrame([(t,) for t in types], "exception_type string")
    out = labels.join(agg, "exception_type", "left").fillna(0, ["reviews", "reviewed_flags", "data_errors", "unflagged_reviews"])
    precision = F.when(
        F.col("reviewed_flags") > 0, F.col("data_errors").cast("double") / F.col("reviewed_flags").cast("double")
    )
    return out.withColumn("precision", precision)


def run_changes(previous: DataFrame, current: DataFrame, current_panel: DataFrame) -> DataFrame:
    """Flags of two runs by (ticker, quarter, exception_type): still open, new, resolved, or dropped with the company.

    Both reports are tagged and counted in one aggregation; grouping matches
    NULL with NULL.
    """
    keys = ["ticker", "quarter", "exception_type"]
    both = previous.select(*keys, F.lit(False).alias("_cur")).unionByName(current.select(*keys, F.lit(True).alias("_cur")))
    counts = both.groupBy(*keys).agg(
        F.count_if(~F.col("_cur")).cast("bigint").alias("previous_flags"),
        F.count_if(F.col("_cur")).cast("bigint").alias("current_flags"),
    )
    listed = current_panel.select("ticker").distinct().withColumn("_listed", F.lit(True))
    out = counts.join(listed, "ticker", "left")
    status = (
        F.when((F.col("previous_flags") > 0) & (F.col("current_flags") > 0), "open")
        .when(F.col("current_flags") > 0, "new")
        .when(F.col("_listed"), "resolved")
        .otherwise("dropped")
    )
    return out.select(*keys, "previous_flags", "current_flags", status.alias("status"))


def flag_count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per distinct (ticker, quarter, exception_type, reason), after-count minus before-count, where nonzero.

    Both reports are unioned with +1/-1 weights and summed in one
    aggregation; grouping matches NULL with NULL.
    """
    keys = ["ticker", "quarter", "exception_type", "reason"]
    both = before.select(*keys, F.lit(-1).alias("_d")).unionByName(after.select(*keys, F.lit(1).alias("_d")))
    return both.groupBy(*keys).agg(F.sum("_d").cast("bigint").alias("_delta")).filter(F.col("_delta") != 0)


def report_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Flags that appeared ('added') or disappeared ('removed') between two reports, with the change in count."""
    ch = flag_count_changes(before, after)
    return ch.select(
        "ticker",
        "quarter",
        "exception_type",
        "reason",
        F.when(F.col("_delta") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs("_delta").cast("bigint").alias("n"),
    )


def new_flags(before: DataFrame, after: DataFrame) -> DataFrame:
    """Flag keys that occur more often in ``after`` than in ``before``."""
    return flag_count_changes(before, after).filter(F.col("_delta") > 0).drop("_delta")


def planted_fault_recall(edits: DataFrame, added: DataFrame) -> DataFrame:
    """Per fault edit: whether a new flag fell on its ticker inside its quarter range, and the new flag types.

    Edits are expanded into their quarter labels and meet the new flags in an
    equi-join on (ticker, quarter).
    """
    e = edit_quarters(edits).select(
        "edit_id", F.col("ticker").alias("_e_ticker"), "_edit_quarter"
    )
    n = added.select("ticker", "quarter", "exception_type")
    hits = e.join(n, (e["_e_ticker"] == n["ticker"]) & (e["_edit_quarter"] == n["quarter"]), "inner")
    types = hits.groupBy("edit_id").agg(F.sort_array(F.collect_set("exception_type")).alias("_types"))
    out = edits.select("edit_id", "action", "field").join(types, "edit_id", "left")
    new_types = F.coalesce(F.col("_types"), F.array().cast("array<string>"))
    return out.select("edit_id", "action", "field", (F.size(new_types) > 0).alias("caught"), new_types.alias("new_types"))
