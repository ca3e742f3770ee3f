-- Each income period's last complete bar at or before 00:00 local time of period_end; equal times take the larger close.
WITH b AS (
    SELECT ticker, timezone(exchange_tz, bar_ts) AS local_ts, max(close) AS close
    FROM price_bars
    WHERE close IS NOT NULL AND NOT isnan(close) AND volume IS NOT NULL AND exchange_tz IS NOT NULL
    GROUP BY ALL
), p AS (
    SELECT DISTINCT ticker, period_end, CAST(period_end AS TIMESTAMP) AS t FROM income_items
)
SELECT p.ticker, p.period_end, b.close AS quarter_end_price, b.local_ts AS bar_local_ts
FROM p ASOF LEFT JOIN b ON p.ticker = b.ticker AND p.t >= b.local_ts
