"""Company facts: the current share count and share-count jumps between snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from panelcheck.functions.numeric import clean


def current_shares(info: DataFrame) -> DataFrame:
    """Per ticker, shares in millions from its latest snapshot (ties: largest count, missing last).

    NULL, NaN and zero counts give NULL.
    """
    s = clean("shares_outstanding")
    order = F.struct(F.col("fetched_at"), s.isNotNull(), s)
    snap = info.groupBy("ticker").agg(F.max_by(s, order).alias("_shares"))
    return snap.select("ticker", F.when(F.col("_shares") != 0, F.col("_shares") / F.lit(1e6)).alias("shares_out_mm"))


def join_shares(income: DataFrame, info: DataFrame) -> DataFrame:
    """Each income period with its company's current share count in millions."""
    periods = income.select("ticker", "period_end").distinct()
    return periods.join(current_shares(info), "ticker", "left").select("ticker", "period_end", "shares_out_mm")


def share_count_jumps(info: DataFrame, up: float = 1.5, down: float = 2.0 / 3.0) -> DataFrame:
    """Consecutive snapshots whose share count moved by a split-like ratio (>= 1.5 or <= 2/3)."""
    snaps = info.groupBy("ticker", "fetched_at").agg(F.max(clean("shares_outstanding")).alias("shares"))
    w = Window.partitionBy("ticker").orderBy("fetched_at")
    snaps = snaps.withColumns({"prev_fetched_at": F.lag("fetched_at").over(w), "prev_shares": F.lag("shares").over(w)})
    ratio = F.try_divide(F.col("shares"), F.col("prev_shares"))
    out = snaps.filter(
        F.col("prev_fetched_at").isNotNull() & (F.col("shares") > 0) & (F.col("prev_shares") > 0)
    ).withColumn("ratio", ratio)
    out = out.filter((F.col("ratio") >= F.lit(up)) | (F.col("ratio") <= F.lit(down)))
    return out.select("ticker", "prev_fetched_at", "fetched_at", "prev_shares", "shares", "ratio")
