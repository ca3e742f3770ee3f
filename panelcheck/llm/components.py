"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcheck.llm import files


def connected_components(links: DataFrame) -> DataFrame:
    """``set_id`` and ``group`` (the smallest id that links reach) of every end of the links (a, b).

    Alternates large-star and small-star steps (Kiveris et al., 2014): each hangs neighbours on the smallest id they
    know, until nothing changes. Every step is written to the shared folder, which keeps the plans short: the driver
    holds on to the descriptions of all plans that have run.
    """
    ordered = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    edges, last = files.stored(links.filter("a != b").select(*ordered).distinct(), "components"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = files.stored(hung.filter("a != b").distinct(), "components")
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        hung = edges.join(least, "a")
        hung = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
        edges = files.stored(hung.filter("a != b").distinct(), "components")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.pmod("b", F.lit(1 << 30)))).first()
        if state == last:
            break
        last = state
    return edges.select(F.col("a").alias("set_id"), F.col("b").alias("group")).union(edges.select("b", "b").distinct())
