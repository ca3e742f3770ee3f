-- Every bar with its exchange-local wall time and local date (NULL when the zone is NULL).
SELECT ticker, bar_ts, exchange_tz, bar_interval,
       timezone(exchange_tz, bar_ts) AS local_ts,
       CAST(timezone(exchange_tz, bar_ts) AS DATE) AS local_date
FROM price_bars
