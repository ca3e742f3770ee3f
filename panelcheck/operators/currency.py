"""Panel amounts in one currency, so that figures of different companies can be added."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from panelcheck.functions.numeric import clean
from panelcheck.functions.text import well_formed_quarter
from panelcheck.operators.prices import quarter_last_day
from panelcheck.operators.reports import with_market
from panelcheck.operators.series import latest_lines
from panelcheck.schema import MEASURES

MONEY = [m for m in MEASURES if m != "shares_out_mm"]


def reporting_currency(info: DataFrame) -> DataFrame:
    """Per ticker, the currency of its latest company facts that name one; ties take the smallest text."""
    named = info.filter(F.col("ticker").isNotNull() & F.col("currency").isNotNull())
    newest_first = F.struct(F.isnull("fetched_at"), -F.unix_micros("fetched_at"), F.col("currency"))
    return named.groupBy("ticker").agg(F.min_by("currency", newest_first).alias("currency"))


def quarter_end_rates(quarters: DataFrame, rates: DataFrame) -> DataFrame:
    """US dollars per unit for each (currency, quarter): the latest usable rate dated on or before the quarter's last day.

    Of several rates for one date the last published counts, then the largest.
    A currency's dates and quarters are one short series, however many
    companies report in it, so a running window finds the rates.
    """
    usable = rates.filter((F.col("usd_per_unit") > 0) & ~F.isnan("usd_per_unit") & (F.col("usd_per_unit") < float("inf")))
    by_date = usable.groupBy("currency", F.col("rate_date").alias("_day")).agg(
        F.max_by("usd_per_unit", F.struct("published_at", "usd_per_unit")).alias("_rate")
    )
    asked = quarters.filter(well_formed_quarter("quarter")).select("currency", "quarter").distinct()
    asked = asked.withColumn("_day", quarter_last_day(F.col("quarter")))
    both = by_date.unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("currency").orderBy("_day", F.col("quarter").isNotNull())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_rate", F.last("_rate", ignorenulls=True).over(so_far))
    return found.filter(F.col("quarter").isNotNull()).select("currency", "quarter", "_rate")


def currency_normalized_panel(panel: DataFrame, info: DataFrame, rates: DataFrame) -> DataFrame:
    """Every panel row with its money columns in US dollars, the currency it reports in and the rate used.

    Dollar reporters keep their amounts.  Without a currency, a rate or a
    well-formed quarter the rate and the money columns are NULL; no row is
    dropped.  NaN measures become NULL.
    """
    rows = panel.join(reporting_currency(info), "ticker", "left")
    rows = rows.join(quarter_end_rates(rows, rates), ["currency", "quarter"], "left")
    rows = rows.withColumn("usd_rate", F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.col("_rate")))
    measures = [(clean(m) * F.col("usd_rate") if m in MONEY else clean(m)).alias(m) for m in MEASURES]
    return rows.select("line_no", "ticker", "quarter", "currency", "usd_rate", *measures)


def market_quarter_totals(panel: DataFrame, info: DataFrame, rates: DataFrame, basket: DataFrame) -> DataFrame:
    """Revenue, income, assets and market value in US dollars per listing market and quarter.

    Each company-quarter counts once, with its last delivered line; companies
    without a rate are counted apart and add nothing.
    """
    rows = with_market(currency_normalized_panel(latest_lines(panel), info, rates), basket)
    return rows.groupBy("market", "quarter").agg(
        F.count(F.lit(1)).cast("bigint").alias("companies"),
        F.count_if(F.col("usd_rate").isNull()).cast("bigint").alias("unconverted"),
        F.sum("revenue_mm").alias("revenue_usd_mm"),
        F.sum("net_income_mm").alias("net_income_usd_mm"),
        F.sum("total_assets_mm").alias("total_assets_usd_mm"),
        F.sum(F.col("quarter_end_price") * F.col("shares_out_mm")).alias("market_value_usd_mm"),
    )
