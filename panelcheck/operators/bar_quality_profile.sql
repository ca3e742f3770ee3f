-- Per company: rows, missing closes and zones, zero volumes, re-delivered rows, conflicting keys, first and last bar.
WITH k AS (
    SELECT ticker, bar_ts, bar_interval,
           count(DISTINCT CASE WHEN isnan(close) THEN NULL ELSE close END) AS closes
    FROM price_bars
    GROUP BY ALL
), d AS (
    SELECT ticker, count(*) AS distinct_rows
    FROM (SELECT DISTINCT ticker, bar_ts, exchange_tz, bar_interval, close, volume FROM price_bars)
    GROUP BY ticker
), c AS (
    SELECT ticker, count(*) FILTER (WHERE closes > 1) AS conflicting_keys FROM k GROUP BY ticker
)
SELECT p.ticker,
    count(*)::BIGINT AS rows,
    count(*) FILTER (WHERE p.close IS NULL OR isnan(p.close))::BIGINT AS missing_close,
    count(*) FILTER (WHERE p.exchange_tz IS NULL)::BIGINT AS missing_tz,
    count(*) FILTER (WHERE p.volume = 0)::BIGINT AS zero_volume,
    (count(*) - any_value(d.distinct_rows))::BIGINT AS repeated_rows,
    any_value(c.conflicting_keys)::BIGINT AS conflicting_keys,
    min(p.bar_ts) AS first_bar_ts,
    max(p.bar_ts) AS last_bar_ts
FROM price_bars p
JOIN d ON d.ticker = p.ticker
JOIN c ON c.ticker = p.ticker
GROUP BY p.ticker
