"""Reading the landed tables with explicit schemas.

Every table is read with its declared schema, so a missing column fails at
planning time instead of deep inside a rule, and Parquet gets column pruning
and filter pushdown from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcheck.schema import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One landed table, by name, from a folder holding ``<name>.parquet``.

    Tables with a declared schema are read with it; others are read as stored.
    """
    reader = spark.read.format(fmt)
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table_path(base_dir, name))


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a file stream with its declared schema.

    The table may be one file or a folder of part files with any names; new
    files that land there are picked up by later micro-batches.
    """
    reader = spark.readStream.format("parquet").schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # written as a pattern, because a stream takes a plain path for a folder
    return reader.load(f"{base_dir.rstrip('/')}/{name}.parque[t]")
