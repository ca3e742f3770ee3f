-- One bar per (ticker, bar_ts, bar_interval); the close only when every delivered non-missing close agrees.
WITH b AS (
    SELECT *, CASE WHEN isnan(close) THEN NULL ELSE close END AS c FROM price_bars
)
SELECT
    ticker, bar_ts, bar_interval,
    max(exchange_tz) AS exchange_tz,
    CASE WHEN min(c) = max(c) THEN min(c) END AS close,
    max(volume) AS volume,
    count(*)::BIGINT AS copies,
    coalesce(min(c) <> max(c), false) AS conflict
FROM b
GROUP BY ticker, bar_ts, bar_interval
