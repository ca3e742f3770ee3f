"""Price bars: local time, de-duplication, feed quality, stale runs and as-of price lookups.

Bars are the largest feed and one issuer may carry a large share of them as
tick prints.  Per-company windows therefore never run over tick prints: bars
are first reduced by an aggregation with map-side combine to one row per
company and local day, or only daily bars are taken.  Bar keys barely repeat,
so grouping by them would keep every bar of a task in a hash table; those
steps sort small partitions instead (``spread``).
An as-of lookup merges the lookup keys into the reduced day series and takes
the last bar value seen with a running ``last(..., ignorenulls)``, instead
of an inequality join that would pair every key with every earlier bar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from panelcheck.functions.numeric import clean, is_missing
from panelcheck.functions.text import quarter_index, quarter_label, well_formed_quarter


def local_time(df: DataFrame, ts: str = "bar_ts", zone: str = "exchange_tz") -> Column:
    """The instant shown as wall-clock time in the row's IANA zone, without zone (NULL when the zone is NULL)."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit("UTC"), F.col(zone), utc)


def complete(bars: DataFrame) -> DataFrame:
    """Bars usable as prices: a close that is neither NULL nor NaN, a volume and a zone."""
    return bars.filter(~is_missing("close") & F.col("volume").isNotNull() & F.col("exchange_tz").isNotNull())


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by ``keys`` over all of the session's shuffle partitions.

    With the number given, adaptive execution does not merge partitions, so a
    task's memory stays at its share of the rows.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def local_wall_time(bars: DataFrame) -> DataFrame:
    """Every bar with its exchange-local wall time and local date."""
    lt = local_time(bars)
    return bars.select(
        "ticker", "bar_ts", "exchange_tz", "bar_interval", lt.alias("local_ts"), F.to_date(lt).alias("local_date")
    )


def dedupe_price_bars(bars: DataFrame) -> DataFrame:
    """One bar per (ticker, bar_ts, bar_interval); the close only when all delivered closes agree."""
    c = clean("close")
    agg = bars.groupBy("ticker", "bar_ts", "bar_interval").agg(
        F.min(c).alias("_lo"),
        F.max(c).alias("_hi"),
        F.max("volume").alias("volume"),
        F.max("exchange_tz").alias("exchange_tz"),
        F.count(F.lit(1)).cast("bigint").alias("copies"),
    )
    conflict = F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False))
    return agg.select(
        "ticker",
        "bar_ts",
        "bar_interval",
        "exchange_tz",
        F.when(~conflict, F.col("_lo")).alias("close"),
        "volume",
        "copies",
        conflict.alias("conflict"),
    )


def bar_quality_profile(bars: DataFrame) -> DataFrame:
    """Per company: rows, missing closes and zones, zero volumes, re-delivered rows, conflicting bar keys, first and last bar.

    Bars are dealt once on the bar key (ticker, bar_ts, bar_interval), which
    spreads even a tick-heavy company across tasks.  One sort then brings
    equal rows and the rows of one key together; only the per-company totals
    shuffle again, with map-side combine.
    """
    key = Window.partitionBy("ticker", "bar_ts", "bar_interval").orderBy("exchange_tz", "close", "volume")
    whole = key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    c = clean("close")
    rows = spread(bars, "ticker", "bar_ts", "bar_interval").withColumns(
        {
            "_place": F.row_number().over(key),
            "_first_equal": F.rank().over(key),
            "_lo": F.min(c).over(whole),
            "_hi": F.max(c).over(whole),
        }
    )
    return rows.groupBy("ticker").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(is_missing("close")).cast("bigint").alias("missing_close"),
        F.count_if(F.col("exchange_tz").isNull()).cast("bigint").alias("missing_tz"),
        F.count_if(F.col("volume") == 0).cast("bigint").alias("zero_volume"),
        F.count_if(F.col("_place") != F.col("_first_equal")).cast("bigint").alias("repeated_rows"),
        F.count_if((F.col("_place") == 1) & (F.col("_lo") != F.col("_hi"))).cast("bigint").alias("conflicting_keys"),
        F.min("bar_ts").alias("first_bar_ts"),
        F.max("bar_ts").alias("last_bar_ts"),
    )


def stale_bar_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Stretches of at least ``min_bars`` consecutive daily bars with exactly the same close.

    Bars are de-duplicated first (a conflicting or absent close is missing
    and breaks runs); calendar gaps do not break runs.
    """
    return runs_of_equal_closes(bars.filter(F.col("bar_interval") == "1d"), min_bars)


def runs_of_equal_closes(daily: DataFrame, min_bars: int) -> DataFrame:
    """Runs of equal consecutive closes in daily bars; a bar delivered with different closes has none.

    One sort by company and time serves every step.  A run is read off at its
    last bar, which knows the place and time of the run's first.
    """
    bar = Window.partitionBy("ticker", "bar_ts").orderBy("close")
    whole = bar.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bars = spread(daily.select("ticker", "bar_ts", clean("close").alias("close")), "ticker")
    bars = bars.withColumns({"_copy": F.row_number().over(bar), "_lo": F.min("close").over(whole), "_hi": F.max("close").over(whole)})
    bars = bars.filter(F.col("_copy") == 1).select("ticker", "bar_ts", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("close"))

    w = Window.partitionBy("ticker").orderBy("bar_ts")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place, close = F.row_number().over(w), F.col("close")
    starts = ~F.coalesce(close == F.lag("close").over(w), F.lit(False))
    ends = ~F.coalesce(close == F.lead("close").over(w), F.lit(False))
    bars = bars.withColumns({"_place": place, "_starts": starts, "_ends": ends})
    first = F.last(F.when(F.col("_starts"), F.struct("bar_ts", "_place")), ignorenulls=True).over(so_far)
    runs = bars.withColumn("_first", first).filter(F.col("_ends") & close.isNotNull())
    length = (F.col("_place") - F.col("_first._place") + 1).cast("bigint")
    runs = runs.select("ticker", F.col("_first.bar_ts").alias("run_start"), F.col("bar_ts").alias("run_end"), length.alias("run_length"), "close")
    return runs.filter(F.col("run_length") >= F.lit(int(min_bars)))


def _asof_last(keys: DataFrame, key_date: str, days: DataFrame, day_date: str, value: str) -> DataFrame:
    """For each key row, the ``value`` of its ticker's latest day row with date <= the key's date.

    ``days`` must hold at most one row per (ticker, date).  Day rows sort
    before key rows on the same date, so equality counts.
    """
    key_cols = keys.columns
    k = keys.select(
        *[F.col(c) for c in key_cols],
        F.col(key_date).alias("_d"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(days.schema[value].dataType).alias("_v"),
    )
    d = days.select(
        *[F.col(c) if c == "ticker" else F.lit(None).cast(keys.schema[c].dataType).alias(c) for c in key_cols],
        F.col(day_date).alias("_d"),
        F.lit(0).alias("_side"),
        F.col(value).alias("_v"),
    )
    w = Window.partitionBy("ticker").orderBy("_d", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = k.unionByName(d).withColumn("_found", F.last("_v", ignorenulls=True).over(w))
    return merged.filter(F.col("_side") == 1).select(*key_cols, F.col("_found").alias(value))


def _best_bar_per_day(bars: DataFrame, day_of) -> DataFrame:
    """One row per (ticker, day): the complete bar with the latest local time, ties to the larger close.

    ``day_of`` maps the local-time column to the day a bar is filed under.
    The (local time, close) struct maximum plans as a sort-based aggregate:
    each task sorts its own bars and combines them to one row per day
    before the only shuffle, which costs less than a two-level hash
    aggregation that would shuffle every bar.
    """
    lt = local_time(bars)
    b = complete(bars).select("ticker", lt.alias("local_ts"), F.col("close"))
    b = b.withColumn("_day", day_of(F.col("local_ts")))
    return b.groupBy("ticker", "_day").agg(F.max(F.struct("local_ts", "close")).alias("_bar"))


def asof_price(income: DataFrame, bars: DataFrame, lookback_start=None) -> DataFrame:
    """For each income period, the close of the last complete bar at or before 00:00 local time of period_end.

    A bar stamped at local midnight serves that date; any later bar of the
    day serves the next date onwards.  ``lookback_start`` (a timestamp
    column or literal) drops older bars.
    """
    if lookback_start is not None:
        bars = bars.filter(F.col("bar_ts") >= lookback_start)

    def serves(lt: Column) -> Column:
        d = F.to_date(lt)
        return F.when(lt == d.cast("timestamp_ntz"), d).otherwise(F.date_add(d, 1))

    days = _best_bar_per_day(bars, serves)
    periods = income.select("ticker", "period_end").distinct()
    found = _asof_last(periods, "period_end", days, "_day", "_bar")
    return found.select(
        "ticker",
        "period_end",
        F.col("_bar.close").alias("quarter_end_price"),
        F.col("_bar.local_ts").alias("bar_local_ts"),
    )


def quarter_last_day(q: Column) -> Column:
    """The last calendar day of a well-formed YYYYQn quarter."""
    idx = quarter_index(q)
    year = F.floor(idx / 4).cast("int")
    month = (idx - year * 4 + 1) * 3
    return F.last_day(F.make_date(year, month.cast("int"), F.lit(1)))


def price_cross_check(panel: DataFrame, bars: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Each panel quarter-end price against the last complete bar close on or before the quarter's last day."""
    rows = panel.filter(F.col("ticker").isNotNull() & well_formed_quarter("quarter")).select(
        "line_no", "ticker", "quarter", "quarter_end_price", quarter_last_day(F.col("quarter")).alias("_qend")
    )
    days = _best_bar_per_day(bars, F.to_date)
    found = _asof_last(rows, "_qend", days, "_day", "_bar")
    out = found.select("line_no", "ticker", "quarter", "quarter_end_price", F.col("_bar.close").alias("bar_close"))
    bar_close = F.col("bar_close")
    qep = clean("quarter_end_price")
    rel = F.when(qep.isNotNull() & bar_close.isNotNull() & (bar_close != 0), F.abs(qep - bar_close) / F.abs(bar_close))
    out = out.withColumn("rel_diff", rel)
    return out.withColumn("mismatch", F.col("rel_diff") > F.lit(float(tolerance)))


def stale_flag_cross_check(stale_flags: DataFrame, bars: DataFrame) -> DataFrame:
    """Stale-price flags against the company's daily bars inside the flagged calendar quarter.

    Bars of companies without a flag leave first, before their local time is
    worked out and before a distinct count has to hold them.
    """
    flags = stale_flags.filter(well_formed_quarter("quarter")).select("line_no", "ticker", "quarter")
    daily = bars.filter(
        (F.col("bar_interval") == "1d") & ~is_missing("close") & F.col("exchange_tz").isNotNull()
    ).join(flags.select("ticker"), "ticker", "left_semi")
    start = F.trunc(F.to_date(local_time(daily)), "quarter")
    per_q = spread(daily.select("ticker", "bar_ts", "close", start.alias("_start")), "ticker", "_start").groupBy("ticker", "_start").agg(
        # labelled after the grouping, or Spark tests the label of every bar before the first join
        quarter_label(F.max("_start")).alias("quarter"),
        F.count_distinct("bar_ts").cast("bigint").alias("bar_count"),
        F.count_distinct("close").cast("bigint").alias("distinct_closes"),
    )
    out = flags.join(per_q, ["ticker", "quarter"], "left").fillna(0, ["bar_count", "distinct_closes"])
    confirmed = F.when(F.col("bar_count") >= 2, F.col("distinct_closes") == 1)
    return out.select("line_no", "ticker", "quarter", "bar_count", "distinct_closes", confirmed.alias("confirmed_stale"))


def feed_freshness(
    basket: DataFrame,
    income: DataFrame,
    balance: DataFrame,
    bars: DataFrame,
    info: DataFrame,
    as_of,
    max_age_days: float = 5.0,
) -> DataFrame:
    """Per basket company: latest statement, balance, complete bar and company-fact stamps up to ``as_of``.

    ``as_of`` is a timestamp column or literal; prices older than
    ``max_age_days`` (or absent) are stale.
    """
    tickers = basket.select("ticker").distinct()

    def latest(df, ts, name):
        return df.filter(F.col(ts) <= as_of).groupBy("ticker").agg(F.max(ts).alias(name))

    out = (
        tickers.join(latest(income, "received_at", "last_income_at"), "ticker", "left")
        .join(latest(balance, "received_at", "last_balance_at"), "ticker", "left")
        .join(latest(complete(bars), "bar_ts", "last_bar_ts"), "ticker", "left")
        .join(latest(info, "fetched_at", "last_info_at"), "ticker", "left")
    )
    age = (F.unix_micros(as_of) - F.unix_micros("last_bar_ts")).cast("double") / F.lit(86400e6)
    out = out.withColumn("price_age_days", age)
    stale = F.col("last_bar_ts").isNull() | (F.col("price_age_days") > F.lit(float(max_age_days)))
    return out.withColumn("stale_prices", stale).select(
        "ticker", "last_income_at", "last_balance_at", "last_bar_ts", "last_info_at", "price_age_days", "stale_prices"
    )
