"""Standardizing landed vendor feeds into the nine-column company-quarter panel.

One plan covers every company at once: restrict the feeds to the basket,
find companies whose used statement items hold unparseable text, drop those
companies whole, pivot statements, join the balance sheet on the exact
period end, apply the current share count, look up the as-of quarter-end
price, and label calendar quarters.  A company with no income rows yields no
rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from panelcheck.functions.numeric import clean
from panelcheck.functions.text import is_bad_number, quarter_label
from panelcheck.operators.company import current_shares
from panelcheck.operators.prices import asof_price
from panelcheck.operators.statements import (
    BALANCE_PIVOT,
    balance_sheet_pivot,
    income_statement_pivot,
    tagged_lines,
    with_eps_fallback,
)
from panelcheck.schema import MEASURES, USED_ITEMS

PANEL_OUT = ["ticker", "period_end", "quarter", *MEASURES]


@dataclass
class Feeds:
    income: DataFrame
    balance: DataFrame
    bars: DataFrame
    info: DataFrame
    basket: DataFrame


@dataclass
class IngestResult:
    panel: DataFrame
    quarantine: DataFrame
    failed: DataFrame


def basket_filter(feed: DataFrame, basket: DataFrame) -> DataFrame:
    """Rows of ``feed`` whose ticker is exactly a basket ticker; a semi join, so repeated basket rows never multiply."""
    return feed.join(basket.select("ticker"), "ticker", "left_semi")


def bad_used_records(income: DataFrame, balance: DataFrame) -> DataFrame:
    """Used-item statement rows whose value text does not parse."""
    lines = tagged_lines(income, balance)
    return lines.filter(F.col("item").isin(USED_ITEMS) & is_bad_number("value"))


def ingest_feeds_to_panel(
    feeds: Feeds,
    as_of: Column,
    lookback_months: int = 48,
    quarantine: DataFrame | None = None,
    round_values: bool = False,
) -> IngestResult:
    """The panel of all basket companies whose feeds validate, one row per (ticker, income period end).

    ``round_values`` rounds amounts, shares and price to 2 places and EPS to
    4, half to even, for deliveries that publish rounded figures; by default
    values are kept as delivered.

    ``quarantine`` may pass the already stored bad records of these feeds, so
    the failing companies are read from that small table instead of
    re-scanning the statements in every branch that needs them.
    """
    income = basket_filter(feeds.income, feeds.basket)
    balance = basket_filter(feeds.balance, feeds.basket)
    bars = basket_filter(feeds.bars, feeds.basket)
    info = basket_filter(feeds.info, feeds.basket)

    if quarantine is None:
        quarantine = bad_used_records(income, balance)
    failed = quarantine.select("ticker").distinct()
    income = income.join(failed, "ticker", "left_anti")
    balance = balance.join(failed, "ticker", "left_anti")

    inc = with_eps_fallback(income_statement_pivot(income))
    bal = balance_sheet_pivot(balance)
    rows = inc.join(bal, ["ticker", "period_end"], "left")
    rows = rows.join(current_shares(info), "ticker", "left")
    start = as_of - F.expr(f"INTERVAL {int(lookback_months)} MONTHS")
    prices = asof_price(income, bars, lookback_start=start).select("ticker", "period_end", "quarter_end_price")
    rows = rows.join(prices, ["ticker", "period_end"], "left")
    scale = F.lit(1e6)
    panel = rows.select(
        "ticker",
        "period_end",
        quarter_label("period_end").alias("quarter"),
        clean(F.col("revenue") / scale).alias("revenue_mm"),
        clean(F.col("net_income") / scale).alias("net_income_mm"),
        clean(F.col(BALANCE_PIVOT["Stockholders Equity"]) / scale).alias("total_equity_mm"),
        clean(F.col(BALANCE_PIVOT["Total Assets"]) / scale).alias("total_assets_mm"),
        clean("shares_out_mm").alias("shares_out_mm"),
        clean("eps_reported").alias("eps_reported"),
        clean("quarter_end_price").alias("quarter_end_price"),
    )
    if round_values:
        panel = panel.withColumns(
            {m: F.bround(F.col(m), 4 if m == "eps_reported" else 2) for m in MEASURES}
        )
    return IngestResult(panel=panel, quarantine=quarantine, failed=failed)


def feeds_as_of(feeds: Feeds, at: Column) -> Feeds:
    """The feeds as they stood at a moment: statement lines received, facts fetched and bars stamped by then."""
    return Feeds(
        income=feeds.income.filter(F.col("received_at") <= at),
        balance=feeds.balance.filter(F.col("received_at") <= at),
        bars=feeds.bars.filter(F.col("bar_ts") <= at),
        info=feeds.info.filter(F.col("fetched_at") <= at),
        basket=feeds.basket,
    )


def ingest_status(feeds: Feeds) -> DataFrame:
    """Per ticker seen in the basket or any feed: basket membership, load status, panel rows and bad records.

    All tickers and their markers are unioned as narrow projections and
    aggregated once, so each feed is read once.  A loaded company has one panel
    row for each of its income periods.
    """
    false, true = F.lit(False), F.lit(True)

    def marks(df, in_basket, has_feed, has_income, bad):
        period = F.col("period_end") if "period_end" in df.columns else F.lit(None).cast("date")
        period = F.when(has_income, period).alias("_p")
        return df.select("ticker", in_basket.alias("_b"), has_feed.alias("_f"), has_income.alias("_i"), bad.alias("_bad"), period)

    used_bad = (F.col("item").isin(USED_ITEMS) & is_bad_number("value")).cast("bigint")
    zero = F.lit(0).cast("bigint")
    parts = [
        marks(feeds.basket, true, false, false, zero),
        marks(feeds.income, false, true, true, used_bad),
        marks(feeds.balance, false, true, false, used_bad),
        marks(feeds.bars, false, true, false, zero),
        marks(feeds.info, false, true, false, zero),
    ]
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    per = allrows.filter(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.max("_b").alias("in_basket"),
        F.max("_f").alias("_has_feed"),
        F.max("_i").alias("_has_income"),
        F.sum("_bad").cast("bigint").alias("bad_records"),
        F.count_distinct("_p").alias("_rows"),
    )
    status = (
        F.when(~F.col("in_basket"), F.lit("not_in_basket"))
        .when(~F.col("_has_feed"), F.lit("no_feed"))
        .when(~F.col("_has_income") | (F.col("bad_records") > 0), F.lit("failed"))
        .otherwise(F.lit("loaded"))
    )
    quarters = F.when(status == "loaded", F.col("_rows")).otherwise(F.lit(0).cast("bigint"))
    return per.select("ticker", "in_basket", status.alias("status"), quarters.alias("quarters_loaded"), "bad_records")
