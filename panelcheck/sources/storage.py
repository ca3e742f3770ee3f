"""Stored tables and CSV exports.

Tables are Parquet folders registered under a name in the session catalog;
writing a name again replaces its contents.  CSV exports keep NULL apart
from empty text: NULL is written as an empty unquoted field and empty text
as ``""``, and the reader maps only the unquoted empty field back to NULL.
Padding blanks are kept on write, quotes are doubled, and the encoding is
UTF-8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from panelcheck.session import shared_dir

# Options shared by CSV writes and reads: header line, RFC 4180 quoting, blanks kept.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On read, a marker that no field holds, so only unquoted empty fields become NULL.
_READ_NULL_MARKER = "\u0001"


def store_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Writes ``df`` as the table ``name`` stored at ``path``, replacing earlier contents; returns the stored table."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def reload_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes a CSV folder with a header, replacing an earlier export at ``path``."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a CSV export back with its schema; NULLs and empty text stay apart, and line breaks stay in their fields."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", _READ_NULL_MARKER).option("multiLine", "true").csv(path)


def with_row_sequence(df: DataFrame, order: list, name: str = "row_no") -> DataFrame:
    """Numbers rows 1..n in ``order`` without moving all rows into one partition.

    The frame is range-partitioned and sorted, each row gets its position
    inside its partition, and a per-partition count (one row per partition,
    so the broadcast is bounded by the partition count) gives each partition
    its offset.  The sorted frame is checkpointed so both passes see the
    same partitioning.
    """
    shared_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
    sorted_df = sorted_df.withColumn("_pos", F.monotonically_increasing_id()).checkpoint()
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    numbered = sorted_df.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    seq = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return numbered.withColumn(name, seq).drop("_pid", "_pos", "_offset", "_first")
