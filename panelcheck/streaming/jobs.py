"""Streaming jobs over arriving panel rows, statement lines and price bars.

Each job reads a file stream with a declared schema, keeps its progress in a
checkpoint under the run folder, and writes to stored tables that survive
stops and restarts:

* row rules are stateless and append to a file sink, which commits each
  batch exactly once;
* latest prices are a streaming aggregation whose state lives in the state
  store; each batch adds the bars that became the latest;
* stale bar runs, the incremental report and feed ingestion recompute only
  the companies a batch touches, over everything received for them so far,
  and add the new result, which takes the place of the earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from panelcheck.functions.numeric import clean
from panelcheck.operators.prices import complete, runs_of_equal_closes
from panelcheck.operators.rules import (
    eps_columns,
    eps_diff_column,
    eps_predicate,
    eps_reason,
    exception_report,
    missing_field_predicate,
    missing_field_reason,
    negative_predicate,
    negative_reason,
)
from panelcheck.plans.ingest import Feeds, bad_used_records, basket_filter, ingest_feeds_to_panel
from panelcheck.schema import INGESTED_PANEL_SCHEMA, PANEL_SCHEMA, REPORT_SCHEMA, STATEMENT_SCHEMA
from panelcheck.streaming.tables import StreamTables, run_available

ROW_FLAG_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType(), True),
        T.StructField("ticker", T.StringType(), True),
        T.StructField("quarter", T.StringType(), True),
        T.StructField("exception_type", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)


def row_rule_flags(rows: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Flags of the three row-local rules (missing field, negative values, EPS mismatch) as (line_no, ticker, quarter, type, reason)."""
    x = rows.withColumns(eps_columns()).withColumn("eps_diff_pct", eps_diff_column())

    def entry(pred, label, reason):
        return F.when(pred, F.struct(F.lit(label).alias("exception_type"), reason.alias("reason")))

    flags = F.array(
        entry(missing_field_predicate(), "MISSING_FIELD", missing_field_reason()),
        entry(negative_predicate(), "NEGATIVE_EQUITY_OR_REVENUE", negative_reason()),
        entry(eps_predicate(tolerance), "EPS_RECONCILIATION_MISMATCH", eps_reason()),
    )
    x = x.select("line_no", "ticker", "quarter", F.filter(flags, lambda e: e.isNotNull()).alias("_f"))
    return x.select("line_no", "ticker", "quarter", F.explode("_f").alias("_e")).select(
        "line_no", "ticker", "quarter", "_e.exception_type", "_e.reason"
    )


def stream_row_rules(spark: SparkSession, stream: DataFrame, folder: str, tolerance: float = 0.02) -> DataFrame:
    """Appends row-rule flags of arriving panel rows to a flag table; returns the table after the stream drains."""
    sink = f"{folder}/flags"
    writer = row_rule_flags(stream, tolerance).writeStream.format("parquet").option("path", sink).outputMode("append")
    run_available(writer, f"{folder}/checkpoint")
    return spark.read.schema(ROW_FLAG_SCHEMA).parquet(sink)


LATEST_PRICE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType(), True),
        T.StructField("bar_ts", T.TimestampType(), True),
        T.StructField("bar_interval", T.StringType(), True),
        T.StructField("exchange_tz", T.StringType(), True),
        T.StructField("close", T.DoubleType(), True),
        T.StructField("volume", T.LongType(), True),
    ]
)


def latest_bar_order() -> Column:
    """Smaller is better: latest bar_ts, then larger close, larger volume, smaller interval text."""
    return F.struct(
        (-F.unix_micros("bar_ts")).alias("a"),
        (-F.col("close")).alias("b"),
        (-F.col("volume")).alias("c"),
        F.col("bar_interval").alias("d"),
    )


def stream_latest_prices(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Keeps one latest complete bar per ticker; the streaming aggregation's state makes arrival order irrelevant."""
    tables = StreamTables(spark, f"{folder}/tables", {"latest_prices": LATEST_PRICE_SCHEMA})
    cols = [f.name for f in LATEST_PRICE_SCHEMA.fields]
    best = complete(stream).groupBy("ticker").agg(F.min_by(F.struct(*cols), latest_bar_order()).alias("_b"))
    updates = best.select("_b.*")

    def add_latest(batch: DataFrame, batch_id: int) -> None:
        tables.finish(tables.add("latest_prices", batch, batch_id), batch_id)

    writer = updates.writeStream.outputMode("update").foreachBatch(add_latest)
    run_available(writer, f"{folder}/checkpoint")
    return tables.current("latest_prices")


DAILY_BAR_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType(), True),
        T.StructField("bar_ts", T.TimestampType(), True),
        T.StructField("close", T.DoubleType(), True),
    ]
)
RUN_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType(), True),
        T.StructField("run_start", T.TimestampType(), True),
        T.StructField("run_end", T.TimestampType(), True),
        T.StructField("run_length", T.LongType(), True),
        T.StructField("close", T.DoubleType(), True),
    ]
)


def stream_stale_bars(spark: SparkSession, stream: DataFrame, folder: str, min_bars: int = 5) -> DataFrame:
    """Maintains stale daily-bar runs as bars arrive in any order.

    Each batch stores its daily bars and recomputes the runs of the tickers
    it touched from all their bars so far, so late bars that split, extend or
    join runs are handled.  A bar delivered with different closes has none.
    """
    tables = StreamTables(spark, f"{folder}/tables", {"bars": DAILY_BAR_SCHEMA, "runs": RUN_SCHEMA})
    daily = stream.filter((F.col("bar_interval") == "1d") & F.col("ticker").isNotNull()).select("ticker", "bar_ts", clean("close").alias("close"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        touched = tables.add("bars", batch, batch_id).select("ticker").distinct()
        tables.add("runs", runs_of_equal_closes(tables.received("bars", touched, batch_id), min_bars), batch_id)
        tables.finish(touched, batch_id)

    writer = daily.writeStream.foreachBatch(merge)
    run_available(writer, f"{folder}/checkpoint")
    return tables.current("runs")


def incremental_exception_report(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Keeps the full exception report current: each batch recomputes every ticker it touches over all rows received."""
    tables = StreamTables(spark, f"{folder}/tables", {"rows": PANEL_SCHEMA, "report": REPORT_SCHEMA})

    def merge(batch: DataFrame, batch_id: int) -> None:
        touched = tables.add("rows", batch, batch_id).select("ticker").distinct()
        tables.add("report", exception_report(tables.received("rows", touched, batch_id)), batch_id)
        tables.finish(touched, batch_id)

    writer = stream.writeStream.foreachBatch(merge)
    run_available(writer, f"{folder}/checkpoint")
    return tables.current("report")


LINE_SCHEMA = T.StructType([*STATEMENT_SCHEMA.fields, T.StructField("feed", T.StringType(), True)])


def stream_feed_ingest(
    spark: SparkSession, income_stream: DataFrame, balance_stream: DataFrame, static: Feeds, as_of: Column, folder: str
) -> DataFrame:
    """Keeps the stored panel current as statement lines arrive.

    Lines of both statements are one tagged stream.  Each batch stores its
    lines and re-ingests the tickers it touched from all their lines so far:
    a later restatement wins, and a ticker that now fails loses all rows.
    The quarantine holds each of their bad lines once.
    """
    tables = StreamTables(spark, f"{folder}/tables", {"lines": LINE_SCHEMA, "quarantine": LINE_SCHEMA, "panel": INGESTED_PANEL_SCHEMA})
    tagged = income_stream.withColumn("feed", F.lit("income_items")).unionByName(
        balance_stream.withColumn("feed", F.lit("balance_items"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        touched = tables.add("lines", batch, batch_id).select("ticker").distinct()
        mine = tables.received("lines", touched, batch_id)
        feeds = Feeds(
            income=mine.filter(F.col("feed") == "income_items").drop("feed"),
            balance=mine.filter(F.col("feed") == "balance_items").drop("feed"),
            bars=static.bars.join(touched, "ticker", "left_semi"),
            info=static.info.join(touched, "ticker", "left_semi"),
            basket=static.basket,
        )
        bad = bad_used_records(basket_filter(feeds.income, feeds.basket), basket_filter(feeds.balance, feeds.basket))
        quarantine = tables.add("quarantine", bad, batch_id)
        tables.add("panel", ingest_feeds_to_panel(feeds, as_of, quarantine=quarantine).panel, batch_id)
        tables.finish(touched, batch_id)

    writer = tagged.writeStream.foreachBatch(merge)
    run_available(writer, f"{folder}/checkpoint")
    return tables.current("panel")


def upsert_panel_delivery(stored: DataFrame, delivery: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merges a delivery into a stored panel keyed by (ticker, quarter): the delivery's highest line_no wins.

    Returns (merged table, set-aside rows with a NULL ticker or quarter).
    Merging the same delivery again yields the same table.
    """
    keyed = delivery.filter(F.col("ticker").isNotNull() & F.col("quarter").isNotNull())
    rejects = delivery.filter(F.col("ticker").isNull() | F.col("quarter").isNull())
    cols = delivery.columns
    best = keyed.groupBy("ticker", "quarter").agg(F.max_by(F.struct(*cols), F.col("line_no")).alias("_r")).select("_r.*")
    merged = stored.join(best.select("ticker", "quarter"), ["ticker", "quarter"], "left_anti").select(*cols)
    return merged.unionByName(best.select(*cols)), rejects


__all__ = [
    "DAILY_BAR_SCHEMA",
    "LATEST_PRICE_SCHEMA",
    "incremental_exception_report",
    "row_rule_flags",
    "stream_feed_ingest",
    "stream_latest_prices",
    "stream_row_rules",
    "stream_stale_bars",
    "upsert_panel_delivery",
]
