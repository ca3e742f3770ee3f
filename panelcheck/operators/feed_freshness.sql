-- Per basket company: latest statement, balance, complete bar and company-fact stamps up to 2026-01-01T00:00Z.
WITH t AS (SELECT DISTINCT ticker FROM basket),
cutoff AS (SELECT TIMESTAMPTZ '2026-01-01 00:00:00+00' AS a),
i AS (SELECT ticker, max(received_at) AS last_income_at FROM income_items, cutoff WHERE received_at <= a GROUP BY ticker),
b AS (SELECT ticker, max(received_at) AS last_balance_at FROM balance_items, cutoff WHERE received_at <= a GROUP BY ticker),
p AS (
    SELECT ticker, max(bar_ts) AS last_bar_ts FROM price_bars, cutoff
    WHERE bar_ts <= a AND close IS NOT NULL AND NOT isnan(close) AND volume IS NOT NULL AND exchange_tz IS NOT NULL
    GROUP BY ticker
),
c AS (SELECT ticker, max(fetched_at) AS last_info_at FROM company_info, cutoff WHERE fetched_at <= a GROUP BY ticker)
SELECT t.ticker, i.last_income_at, b.last_balance_at, p.last_bar_ts, c.last_info_at,
    (epoch_us((SELECT a FROM cutoff)) - epoch_us(p.last_bar_ts))::DOUBLE / 86400e6 AS price_age_days,
    p.last_bar_ts IS NULL OR (epoch_us((SELECT a FROM cutoff)) - epoch_us(p.last_bar_ts))::DOUBLE / 86400e6 > 5 AS stale_prices
FROM t
LEFT JOIN i ON i.ticker = t.ticker
LEFT JOIN b ON b.ticker = t.ticker
LEFT JOIN p ON p.ticker = t.ticker
LEFT JOIN c ON c.ticker = t.ticker
