-- The latest complete bar per ticker: largest bar_ts, then larger close, larger volume, smaller interval.
SELECT ticker, bar_ts, bar_interval, exchange_tz, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_ts DESC, close DESC, volume DESC, bar_interval ASC) AS rn
    FROM price_bars
    WHERE close IS NOT NULL AND NOT isnan(close) AND volume IS NOT NULL AND exchange_tz IS NOT NULL
)
WHERE rn = 1
