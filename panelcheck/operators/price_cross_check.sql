-- Each panel quarter-end price against the last complete bar on or before the quarter's last day, local time.
WITH b AS (
    SELECT ticker, timezone(exchange_tz, bar_ts) AS local_ts, max(close) AS close
    FROM price_bars
    WHERE close IS NOT NULL AND NOT isnan(close) AND volume IS NOT NULL AND exchange_tz IS NOT NULL
    GROUP BY ALL
), p AS (
    SELECT line_no, ticker, quarter, quarter_end_price,
        CAST(make_date(CAST(substr(quarter, 1, 4) AS INTEGER), CAST(substr(quarter, 6, 1) AS INTEGER) * 3, 1)
             + INTERVAL 1 MONTH AS TIMESTAMP) AS next_q
    FROM quarter_panel
    WHERE ticker IS NOT NULL AND regexp_matches(quarter, '^[0-9]{4}Q[1-4]$')
), j AS (
    SELECT p.*, b.close AS bar_close FROM p ASOF LEFT JOIN b ON p.ticker = b.ticker AND p.next_q > b.local_ts
), r AS (
    SELECT line_no, ticker, quarter, quarter_end_price, bar_close,
        CASE WHEN quarter_end_price IS NOT NULL AND NOT isnan(quarter_end_price) AND bar_close IS NOT NULL AND bar_close <> 0
             THEN abs(quarter_end_price - bar_close) / abs(bar_close) END AS rel_diff
    FROM j
)
SELECT *, rel_diff > 0.05 AS mismatch FROM r
