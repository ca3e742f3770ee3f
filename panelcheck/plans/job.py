"""The full exception run: ingest, store and reload, detect, export, summarize.

Every output is written under one run folder.  The stored panel and the
report are written once and read back, which cuts the lineage: summaries
read the persisted report instead of recomputing the rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from panelcheck.operators import reports
from panelcheck.operators.rules import exception_report, rule_rank
from panelcheck.plans.ingest import Feeds, bad_used_records, basket_filter, feeds_as_of, ingest_feeds_to_panel, ingest_status
from panelcheck.schema import INGESTED_PANEL_SCHEMA, REPORT_SCHEMA
from panelcheck.sources.storage import read_csv, store_table, with_row_sequence, write_csv, write_parquet

# Series order of an ingested panel: quarter, then period end.
INGESTED_ORDER = ("period_end",)


@dataclass
class RunOutputs:
    report: DataFrame
    panel_table: str
    folder: str


#: The stored panel that every run replaces.
PANEL_TABLE = "quarter_financials"


def stored_quarantine(spark: SparkSession, feeds: Feeds, path: str) -> DataFrame:
    """Writes the basket's unparseable used-item records to ``path`` and reads them back."""
    income = basket_filter(feeds.income, feeds.basket)
    balance = basket_filter(feeds.balance, feeds.basket)
    bad = bad_used_records(income, balance)
    write_parquet(bad, path)
    return spark.read.schema(bad.schema).parquet(path)


def store_ingested_panel(spark: SparkSession, feeds: Feeds, as_of: Column, folder: str, table: str = PANEL_TABLE) -> DataFrame:
    """Ingests the feeds, writes quarantine, status and load profile, and makes the panel the content of ``table``.

    The table moves to the new run's folder once the panel is written there,
    so an earlier run's panel is replaced whole, or not at all.
    """
    quarantine = stored_quarantine(spark, feeds, f"{folder}/quarantine")
    result = ingest_feeds_to_panel(feeds, as_of, quarantine=quarantine)
    stored = store_table(result.panel, table, f"{folder}/panel")
    write_parquet(reports.load_profile(stored), f"{folder}/load_profile")
    write_parquet(ingest_status(feeds), f"{folder}/ingest_status")
    return stored


def export_report(report: DataFrame, path: str) -> DataFrame:
    """Writes the report as CSV in rule order, then ticker, quarter (NULLs last) and reason, with its export order."""
    order = [rule_rank().asc(), F.col("ticker").asc_nulls_last(), F.col("quarter").asc_nulls_last(), F.col("reason").asc_nulls_last()]
    numbered = with_row_sequence(report, order, "export_order")
    write_csv(numbered.select("ticker", "quarter", "exception_type", "reason", "export_order"), path)
    schema = T.StructType([*REPORT_SCHEMA.fields, T.StructField("export_order", T.LongType(), True)])
    return read_csv(report.sparkSession, path, schema)


def exception_run_end_to_end(spark: SparkSession, feeds: Feeds, as_of: Column, folder: str, table: str = PANEL_TABLE) -> RunOutputs:
    """Ingest, store and reload the panel, run all rules, export the report and write every summary."""
    panel = store_ingested_panel(spark, feeds, as_of, folder, table)
    report = exception_report(panel, order_by=INGESTED_ORDER)
    write_parquet(report, f"{folder}/report")
    report = spark.read.schema(REPORT_SCHEMA).parquet(f"{folder}/report")
    export_report(report, f"{folder}/report_csv")
    write_parquet(reports.counts_by_type(report), f"{folder}/counts_by_type")
    write_parquet(reports.flagged_company_share(panel, report), f"{folder}/flagged_company_share")
    write_parquet(reports.exception_matrix(panel, report), f"{folder}/exception_matrix")
    write_parquet(reports.trend_series(panel, report, order_by=("period_end",)), f"{folder}/trend_series")
    return RunOutputs(report=report, panel_table=table, folder=folder)


def exception_run_changes(spark: SparkSession, feeds: Feeds, previous: Column, current: Column, folder: str) -> DataFrame:
    """Runs the whole job on the feeds of two moments and tells which flags are new, open, resolved or dropped.

    Each run keeps its report and summaries in its own folder; the stored panel
    is the later run's.
    """
    runs = []
    for name, at in (("previous", previous), ("current", current)):
        runs.append(exception_run_end_to_end(spark, feeds_as_of(feeds, at), at, f"{folder}/{name}"))
    return reports.run_changes(runs[0].report, runs[1].report, spark.table(runs[1].panel_table))


def export_ingested_panel_csv(spark: SparkSession, feeds: Feeds, as_of: Column, folder: str) -> DataFrame:
    """Ingests the feeds, writes the status table and the panel as the CSV delivery file, and reads it back."""
    quarantine = stored_quarantine(spark, feeds, f"{folder}/quarantine")
    result = ingest_feeds_to_panel(feeds, as_of, quarantine=quarantine)
    write_parquet(result.panel, f"{folder}/panel")
    panel = spark.read.schema(INGESTED_PANEL_SCHEMA).parquet(f"{folder}/panel")
    write_parquet(ingest_status(feeds), f"{folder}/ingest_status")
    write_csv(panel, f"{folder}/panel_csv")
    return read_csv(spark, f"{folder}/panel_csv", INGESTED_PANEL_SCHEMA)
