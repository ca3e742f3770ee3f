"""The delivered panel against the vendor feeds: matching, explaining flags, and correcting confirmed errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from panelcheck.functions.numeric import clean, ieee_div, is_missing
from panelcheck.functions.text import quarter_label
from panelcheck.operators.prices import stale_flag_cross_check
from panelcheck.operators.quality import yoy_outlier_base_check
from panelcheck.operators.rules import flag_details, flag_rows, rule_stale_price
from panelcheck.operators.series import latest_lines
from panelcheck.operators.statements import statement_restatements
from panelcheck.schema import MEASURES, REQUIRED_FIELDS


def latest_feed_rows(feed_panel: DataFrame) -> DataFrame:
    """One feed row per (ticker, quarter), that of the latest period end, as the struct ``_feed``."""
    row = F.struct("period_end", *MEASURES)
    return feed_panel.groupBy("ticker", "quarter").agg(F.max_by(row, F.col("period_end")).alias("_feed"))


def disagrees(measure: str, tolerance: float) -> Column:
    """Exactly one side lacks the measure, or they differ by more than ``tolerance`` of the feed's value."""
    ours, theirs = clean(measure), clean(F.col("_feed")[measure])
    far = F.coalesce(clean(F.abs(ours - theirs)) > F.lit(float(tolerance)) * F.abs(theirs), F.lit(False))
    return (ours.isNull() != theirs.isNull()) | far


def panel_feed_reconciliation(panel: DataFrame, feed_panel: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Every panel line beside the feed row of its ticker and quarter, and every feed row that no line matches.

    ``differing`` names the measures that disagree.  Repeated lines each match
    the same feed row; missing keys match nothing.
    """
    lines = panel.withColumn("_line", F.lit(True))
    both = lines.join(latest_feed_rows(feed_panel), ["ticker", "quarter"], "full")
    status = F.when(F.col("_feed").isNull(), "panel_only").when(F.col("_line").isNull(), "feed_only").otherwise("matched")
    names = F.array_compact(F.array(*[F.when(disagrees(m, tolerance), F.lit(m)) for m in MEASURES]))
    none = F.array().cast("array<string>")
    return both.select(
        "line_no",
        "ticker",
        "quarter",
        F.col("_feed.period_end").alias("period_end"),
        status.alias("status"),
        F.when(status == "matched", names).otherwise(none).alias("differing"),
    )


def flag_explanations(panel: DataFrame, income: DataFrame, bars: DataFrame) -> DataFrame:
    """A first explanation for each growth, EPS and stale-price flag, from restatements, base quarters, units and bars."""
    flags = flag_rows(panel, carry=["line_no", "ticker", "quarter", "eps_reported"])
    flags = flags.filter(F.col("exception_type").isin("YOY_GROWTH_OUTLIER", "EPS_RECONCILIATION_MISMATCH", "STALE_PRICE_FEED"))

    revenue = income.filter(F.col("item") == "Total Revenue")
    restated = statement_restatements(revenue, revenue.filter(F.lit(False)))
    restated = restated.select("ticker", quarter_label("period_end").alias("quarter"), F.lit(True).alias("_restated")).distinct()
    low_base = yoy_outlier_base_check(panel).groupBy("line_no").agg(F.max("low_base").alias("_low_base"))
    stale = stale_flag_cross_check(rule_stale_price(panel), bars).groupBy("line_no").agg(F.max("confirmed_stale").alias("_still"))
    x = flags.join(restated, ["ticker", "quarter"], "left").join(low_base, "line_no", "left").join(stale, "line_no", "left")

    ratio = ieee_div(F.col("eps_reported"), F.col("eps_computed"))
    growth = F.when(F.col("_restated"), "restated").when(F.col("_low_base"), "low_base").otherwise("one_off_event")
    eps = F.when(ratio.between(98, 102) | ratio.between(0.0098, 0.0102), "units_error").otherwise("one_off_item")
    price = F.when(F.col("_still"), "price_unchanged").when(~F.col("_still"), "stale_feed").otherwise("unconfirmed")
    kind = F.col("exception_type")
    explanation = F.when(kind == "YOY_GROWTH_OUTLIER", growth).when(kind == "STALE_PRICE_FEED", price).otherwise(eps)
    return x.select("line_no", "ticker", "quarter", "exception_type", "reason", explanation.alias("explanation"))


def deciding_verdicts(verdicts: DataFrame) -> DataFrame:
    """The latest verdict per (ticker, quarter, exception_type); of equally late ones, 'genuine_event'."""
    order = F.struct("reviewed_at", F.col("verdict") == "genuine_event")
    return verdicts.groupBy("ticker", "quarter", "exception_type").agg(F.max_by("verdict", order).alias("verdict"))


def _line_types(flags: DataFrame, name: str) -> DataFrame:
    """The distinct flag types of each line, at most one per rule."""
    return flags.groupBy("line_no").agg(F.collect_set("exception_type").alias(name))


def corrected_lines(panel: DataFrame, verdicts: DataFrame, feed_panel: DataFrame) -> DataFrame:
    """The last line of each company-quarter, with measures that a confirmed data error makes suspect taken from the feeds.

    Adds ``corrected``, the replaced measures.  A measure that the feeds do not
    have stays as delivered.
    """
    keys = ["ticker", "quarter", "exception_type"]
    wrong = deciding_verdicts(verdicts).filter(F.col("verdict") == "data_error").select(*keys)
    confirmed = _line_types(flag_details(panel).join(wrong, keys, "left_semi"), "_wrong")
    rows = latest_lines(panel).join(confirmed, "line_no", "left").join(latest_feed_rows(feed_panel), ["ticker", "quarter"], "left")

    def has(label: str) -> Column:
        return F.coalesce(F.array_contains("_wrong", label), F.lit(False))

    suspect = {m: has("MISSING_FIELD") & is_missing(m) if m in REQUIRED_FIELDS else F.lit(False) for m in MEASURES}
    negative = has("NEGATIVE_EQUITY_OR_REVENUE")
    suspect["revenue_mm"] |= has("YOY_GROWTH_OUTLIER") | (negative & (clean("revenue_mm") < 0))
    suspect["total_equity_mm"] |= negative & (clean("total_equity_mm") < 0)
    suspect["quarter_end_price"] |= has("STALE_PRICE_FEED")
    suspect["eps_reported"] |= has("EPS_RECONCILIATION_MISMATCH")
    better = {m: F.when(suspect[m], clean(F.col("_feed")[m])) for m in MEASURES}
    replaced = F.array_compact(F.array(*[F.when(better[m].isNotNull(), F.lit(m)) for m in MEASURES]))
    measures = [F.coalesce(better[m], F.col(m)).alias(m) for m in MEASURES]
    return rows.select("line_no", "ticker", "quarter", *measures, replaced.alias("corrected"))


def with_open_types(corrected: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Reruns the rules and adds ``open_types``: each line's flag types without those judged genuine events."""
    keys = ["ticker", "quarter", "exception_type"]
    genuine = deciding_verdicts(verdicts).filter(F.col("verdict") == "genuine_event").select(*keys)
    still = _line_types(flag_details(corrected.drop("corrected")).join(genuine, keys, "left_anti"), "_open")
    types = F.coalesce(F.sort_array("_open"), F.array().cast("array<string>"))
    return corrected.join(still, "line_no", "left").withColumn("open_types", types).drop("_open")
