"""Revenue over time: what was known when, growth against peers, lasting shifts, and series that two tickers share."""

from __future__ import annotations

import math
from bisect import insort
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from panelcheck.functions.text import parse_number, quarter_index, quarter_of_index
from panelcheck.operators.reports import with_market
from panelcheck.operators.series import latest_lines, yoy_growth

FIGURES = {"revenue": "Total Revenue", "net_income": "Net Income"}
_INF = float("inf")


def _month(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def fundamentals_as_known(income: DataFrame, first: date = date(2019, 1, 31), last: date = date(2025, 12, 31)) -> DataFrame:
    """Sums of each company's last four periods, as known on every month end from ``first`` to ``last``.

    A statement line takes effect at the first month end that is neither
    before its delivery (UTC) nor before its period end.  Each period's values
    thus form a short list of versions, one per month with a delivery, and a
    version is joined only to the months in which it holds and fewer than four
    newer periods are known.  No month is matched with every line.
    """
    parsed = parse_number("value")
    received = F.date_from_unix_date(F.expr("CAST(unix_micros(received_at) DIV 86400000000 AS INT)"))
    lines = income.withColumn("_from", _month(F.greatest(received, F.col("period_end"))))
    best = {c: F.max(F.when(F.col("item") == i, F.struct("received_at", parsed.isNotNull(), parsed.alias("v")))) for c, i in FIGURES.items()}
    versions = lines.groupBy("ticker", "period_end", "_from").agg(*[b.alias(c) for c, b in best.items()])

    period = Window.partitionBy("ticker", "period_end").orderBy("_from")
    so_far = period.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ever = Window.partitionBy("ticker", "period_end")
    versions = versions.withColumns(
        {
            "_until": F.lead("_from").over(period) - 1,
            "_known": F.min("_from").over(ever),
            "_now": F.max("revenue").over(ever)["v"],
            **{c: F.max(c).over(so_far)["v"] for c in FIGURES},
        }
    )
    known = versions.select("ticker", "period_end", "_known").distinct()
    newer = Window.partitionBy("ticker").orderBy("period_end").rowsBetween(1, 4)
    # once all of the next four periods are known, this one is no longer among the latest four
    gone = F.when(F.count("_known").over(newer) == 4, F.max("_known").over(newer) - 1)
    versions = versions.join(known.select("ticker", "period_end", gone.alias("_gone")), ["ticker", "period_end"])

    start = F.greatest("_from", F.lit(first.year * 12 + first.month - 1))
    end = F.least("_until", "_gone", F.lit(last.year * 12 + last.month - 1))  # least skips missing limits
    held = versions.withColumns({"_start": start, "_end": end}).filter("_start <= _end")
    held = held.withColumn("_month", F.explode(F.sequence("_start", "_end")))
    row = F.struct("period_end", *FIGURES, "_now")
    four = held.groupBy("ticker", "_month").agg(F.slice(F.sort_array(F.collect_list(row), asc=False), 1, 4).alias("_p"))

    def total(name: str) -> Column:
        values = F.filter(F.col("_p")[name], lambda v: v.isNotNull())
        return F.when(F.size(values) == 4, F.aggregate(values, F.lit(0.0), lambda a, v: a + v) / F.lit(1e6))

    as_of = F.last_day(F.make_date(F.floor(F.col("_month") / 12).cast("int"), F.col("_month") % 12 + 1, F.lit(1)))
    return four.select(
        as_of.alias("as_of"),
        "ticker",
        F.col("_p")[0]["period_end"].alias("latest_period"),
        total("revenue").alias("revenue_4q_mm"),
        total("net_income").alias("net_income_4q_mm"),
        total("_now").alias("revenue_4q_now_mm"),
    )


def growth_peer_percentile(panel: DataFrame, basket: DataFrame, steps: int = 200) -> DataFrame:
    """Each revenue growth's percentile among all companies of its market in the same quarter.

    Every group is reduced to a quantile sketch, merged across tasks, and read
    at ``steps`` even ranks; a row counts the ranks at or below its own growth.
    The percentile is off by less than ``1 / steps`` and the sketch's 0.001.
    """
    rows = yoy_growth(panel).filter(F.col("quarter").isNotNull() & (F.abs("revenue_yoy") < _INF))
    rows = with_market(rows, basket)
    ranks = [i / steps for i in range(1, steps + 1)]
    groups = rows.groupBy("market", "quarter").agg(
        F.count(F.lit(1)).cast("bigint").alias("peers"), F.percentile_approx("revenue_yoy", ranks, 1000).alias("_grid")
    )
    below = F.size(F.filter("_grid", lambda g: g <= F.col("revenue_yoy")))
    out = rows.join(groups, ["market", "quarter"]).withColumn("percentile", below / F.lit(float(steps)))
    return out.select("line_no", "ticker", "quarter", "market", "revenue_yoy", "peers", "percentile")


def split_levels(values: list[float], least: int = 4, penalty: float = 5.0) -> list[tuple[int, int, float]]:
    """Start, length and median of each segment of the best split of a series.

    The best split has the least sum of distances to the segments' medians,
    plus ``penalty`` for each segment after the first.
    """
    n = len(values)
    if n < least:
        return []
    cost = [[_INF] * (n + 1) for _ in range(n)]
    for i in range(n):
        held: list[float] = []
        total = 0.0
        for j in range(i, n):
            if held:  # a new value adds its distance to the middle of the values before it
                low, high = held[(len(held) - 1) // 2], held[len(held) // 2]
                total += max(low - values[j], values[j] - high, 0.0)
            insort(held, values[j])
            if j - i + 1 >= least:
                cost[i][j + 1] = total
    best, cut = [0.0] + [_INF] * n, [0] * (n + 1)
    for end in range(least, n + 1):
        options = [(best[i] + cost[i][end] + (penalty if i else 0.0), i) for i in range(end - least + 1)]
        best[end], cut[end] = min(options)
    out, end = [], n
    while end:
        part = sorted(values[cut[end] : end])
        out.append((cut[end], len(part), (part[(len(part) - 1) // 2] + part[len(part) // 2]) / 2))
        end = cut[end]
    return out[::-1]


def revenue_level_shifts(panel: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Quarters from which a company's revenue stays on another level, with the factor between the levels.

    Levels are found on the logarithm of revenue, for each company on its own;
    a segment has at least four quarters.
    """

    @F.pandas_udf("array<struct<at:int,segment_rows:bigint,factor:double>>")
    def shifts(series: pd.Series) -> pd.Series:
        found = []
        for values in series:
            levels = split_levels(list(values), penalty=penalty)
            found.append([(b[0], b[1], math.exp(b[2] - a[2])) for a, b in zip(levels, levels[1:])])
        return pd.Series(found)

    usable = latest_lines(panel).filter((F.col("revenue_mm") > 0) & (F.col("revenue_mm") < _INF))
    row = F.struct("quarter", "line_no", F.log("revenue_mm").alias("v"))
    series = usable.groupBy("ticker").agg(F.sort_array(F.collect_list(row)).alias("_s")).filter(F.size("_s") >= 8)
    found = series.select("ticker", "_s", F.explode(shifts(F.col("_s.v"))).alias("_f"))
    first = F.col("_s")[F.col("_f.at")]
    return found.select(first["line_no"].alias("line_no"), "ticker", first["quarter"].alias("quarter"), "_f.segment_rows", "_f.factor")


def ticker_changes(panel: DataFrame, tolerance: float = 0.001, least: int = 8) -> DataFrame:
    """Pairs of tickers whose quarterly growth agrees over at least ``least`` (8 or more) quarters in a row.

    Any eight quarters in a row hold four that start with a year, so two such
    tickers agree over one whole calendar year.  That year's growths, rounded
    to cells, are the key that both meet under: one ticker's own cells, and all
    cells within ``tolerance`` of the other's.  Only pairs that meet are
    compared quarter by quarter.
    """
    width = 4 * tolerance
    rows = latest_lines(panel).select("ticker", quarter_index("quarter").alias("q"), F.col("revenue_mm").alias("v"))
    rows = rows.filter(F.col("q").isNotNull() & (F.col("v") > 0) & (F.col("v") < _INF))
    before = rows.select("ticker", (F.col("q") + 1).alias("q"), F.col("v").alias("_before"))
    growth = rows.join(before, ["ticker", "q"]).filter("v != _before").select("ticker", "q", (F.col("v") / F.col("_before")).alias("g"))

    years = growth.groupBy("ticker", F.floor(F.col("q") / 4).alias("year")).agg(F.sort_array(F.collect_list(F.struct("q", "g"))).alias("_g"))
    years = years.filter(F.size("_g") == 4).select("ticker", "year", F.col("_g.g").alias("g"))

    def cell(g: Column) -> Column:
        return F.floor(g / width)

    own = years.select(F.col("ticker").alias("ticker_a"), "year", F.transform("g", cell).alias("cells"))
    near = years.select(F.col("ticker").alias("ticker_b"), "year", "g")
    for k in range(4):  # a growth reaches one cell or two
        g = F.col("g")[k]
        near = near.withColumn(f"_{k}", F.explode(F.sequence(cell(g - 1.01 * tolerance), cell(g + 1.01 * tolerance))))
    near = near.select("ticker_b", "year", F.array("_0", "_1", "_2", "_3").alias("cells"))
    pairs = own.join(near, ["year", "cells"]).filter("ticker_a < ticker_b").select("ticker_a", "ticker_b").distinct()

    a, b = growth.toDF("ticker_a", "q", "ga"), growth.toDF("ticker_b", "q", "gb")
    agreed = pairs.join(a, "ticker_a").join(b, ["ticker_b", "q"]).filter(F.abs(F.col("ga") - F.col("gb")) <= tolerance)
    place = F.row_number().over(Window.partitionBy("ticker_a", "ticker_b").orderBy("q"))
    runs = agreed.withColumn("_run", F.col("q") - place).groupBy("ticker_a", "ticker_b", "_run").agg(F.count(F.lit(1)).alias("n"), F.min("q").alias("q"))
    longest = runs.groupBy("ticker_a", "ticker_b").agg(F.max(F.struct("n", (-F.col("q")).alias("minus_q"))).alias("_r")).filter(F.col("_r.n") >= least)
    return longest.select("ticker_a", "ticker_b", quarter_of_index(-F.col("_r.minus_q")).alias("first_quarter"), F.col("_r.n").alias("quarters"))


def statement_identities(
    income: DataFrame, balance: DataFrame, tolerance: float = 0.01, min_share: float = 0.95, min_periods: int = 30
) -> DataFrame:
    """Sums part_1 + part_2 = total between statement items that hold for nearly every company and period.

    Held sums are rare and counted first.  Only those that hold often enough to
    reach ``min_share`` of ``min_periods`` are then looked for in all periods.
    """
    parsed = parse_number("value")
    lines = income.unionByName(balance).filter(F.col("item").isNotNull()).groupBy("ticker", "period_end", "item")
    value = lines.agg(F.max_by(parsed, F.struct("received_at", parsed.isNotNull(), parsed)).alias("v")).filter(F.col("v").isNotNull())
    periods = value.groupBy("ticker", "period_end").agg(F.map_from_entries(F.collect_list(F.struct("item", "v"))).alias("v"))

    def counted(p1: Column, p2: Column, total: Column) -> Column:
        least = F.lit(float(tolerance)) * F.abs(total)
        return (F.abs(p1) > least) & (F.abs(p2) > least)

    def holds(p1: Column, p2: Column, total: Column) -> Column:
        return F.abs(p1 + p2 - total) <= F.lit(float(tolerance)) * F.abs(total)

    items = F.sort_array(F.map_entries("v"))
    pairs = F.flatten(F.transform("_i", lambda x: F.transform(F.filter("_i", lambda y: y["key"] > x["key"]), lambda y: F.struct(x.alias("x"), y.alias("y")))))
    each = periods.select("v", items.alias("_i")).select("_i", F.explode(pairs).alias("_p"))
    x, y = F.col("_p")["x"], F.col("_p")["y"]
    fits = F.filter("_i", lambda t: (t["key"] != x["key"]) & (t["key"] != y["key"]) & counted(x["value"], y["value"], t["value"]) & holds(x["value"], y["value"], t["value"]))
    held = each.select(x["key"].alias("part_1"), y["key"].alias("part_2"), F.explode(fits).alias("_t"))
    held = held.withColumn("total", F.col("_t.key"))
    held = held.groupBy("part_1", "part_2", "total").agg(F.count(F.lit(1)).alias("held")).filter(F.col("held") >= min_share * min_periods)

    # there are at most as many candidates as ways to choose three item names, however many periods: they are sent to the
    # periods, as all periods with one first part would otherwise meet in one task
    with_part = periods.select("v", F.explode(F.map_keys("v")).alias("part_1")).join(F.broadcast(held), "part_1")
    p1, p2, total = F.col("v")[F.col("part_1")], F.try_element_at("v", "part_2"), F.try_element_at("v", "total")
    found = with_part.filter(counted(p1, p2, total)).groupBy("part_1", "part_2", "total", "held").agg(F.count(F.lit(1)).alias("periods"))
    found = found.withColumn("share", F.col("held") / F.col("periods"))
    return found.filter((F.col("periods") >= min_periods) & (F.col("share") >= min_share)).select("part_1", "part_2", "total", "periods", "held", "share")
