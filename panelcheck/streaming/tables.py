"""Tables that streaming micro-batches add rows to.

A micro-batch never changes rows that are already stored: it adds its own as
plain Parquet, below ``batch=<id>/run=<start of the stream>``.  A company's
current rows are those of the newest batch that touched it, so an update or a
company left without rows costs only the new rows.

A batch first adds its result rows and last the companies it touched
(``finish``).  Rows count only for companies listed there, from the newest run
of their batch.  So a batch that broke off is ignored, and its repetition
after a restart takes its place without deleting anything.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

_TOUCHED = "touched"
_PLACE = ["batch", "run"]


class StreamTables:
    """The tables below ``folder`` that one stream adds rows to; each has a ``ticker`` column, which may be NULL."""

    def __init__(self, spark: SparkSession, folder: str, schemas: dict[str, T.StructType]):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schemas = {**schemas, _TOUCHED: T.StructType([T.StructField("ticker", T.StringType())])}
        self.run = time.time_ns()
        for name in self.schemas:  # an empty addition, so that tables can be read before the first batch
            empty = spark.createDataFrame([], self._stored_schema(name))
            empty.write.mode("append").partitionBy(*_PLACE).parquet(f"{self.folder}/{name}")

    def _stored_schema(self, name: str) -> T.StructType:
        return T.StructType([*self.schemas[name].fields, *[T.StructField(c, T.LongType()) for c in _PLACE]])

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.schema(self._stored_schema(name)).parquet(f"{self.folder}/{name}")

    def add(self, name: str, rows: DataFrame, batch: int) -> DataFrame:
        """Adds a batch's rows to a table and returns them as stored."""
        columns = self.schemas[name].fieldNames()
        rows.select(*columns).write.parquet(f"{self.folder}/{name}/batch={batch}/run={self.run}")
        return self._stored(name).filter((F.col("batch") == batch) & (F.col("run") == self.run)).select(*columns)

    def finish(self, touched: DataFrame, batch: int) -> None:
        """Makes the batch's rows count for the companies in ``touched``, also for those without new rows."""
        self.add(_TOUCHED, touched.select("ticker").distinct(), batch)

    def received(self, name: str, touched: DataFrame, batch: int) -> DataFrame:
        """All rows that this and earlier batches added for the companies in ``touched``."""
        earlier = self._stored(_TOUCHED).filter(F.col("batch") < batch).groupBy("ticker", "batch").agg(F.max("run").alias("run"))
        earlier = earlier.join(touched, earlier["ticker"].eqNullSafe(touched["ticker"]), "left_semi")
        own = touched.select("ticker", F.lit(batch).cast("long").alias("batch"), F.lit(self.run).alias("run"))
        return self._rows_at(name, earlier.unionByName(own))

    def current(self, name: str) -> DataFrame:
        """Each company's rows from the newest batch that touched it."""
        newest = self._stored(_TOUCHED).groupBy("ticker").agg(F.max(F.struct(*_PLACE)).alias("newest"))
        return self._rows_at(name, newest.select("ticker", "newest.*"))

    def _rows_at(self, name: str, places: DataFrame) -> DataFrame:
        rows = self._stored(name)
        same = same_keys(rows, places, ["ticker", *_PLACE])
        return rows.join(places, same, "left_semi").select(*self.schemas[name].fieldNames())


def same_keys(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on equal keys; NULL matches NULL."""
    out = F.lit(True)
    for k in keys:
        out = out & a[k].eqNullSafe(b[k])
    return out


def run_available(query_builder, checkpoint: str):
    """Starts a stream that processes everything available now, then waits for it to finish."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
