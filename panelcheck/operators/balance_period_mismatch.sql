-- Income periods without a balance sheet on the same date, with the nearest balance period end (ties to the earlier).
WITH i AS (SELECT DISTINCT ticker, period_end FROM income_items),
b AS (SELECT DISTINCT ticker, period_end FROM balance_items),
u AS (SELECT * FROM i WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.ticker = i.ticker AND b.period_end = i.period_end)),
pairs AS (
    SELECT u.ticker, u.period_end, b.period_end AS bal,
        row_number() OVER (PARTITION BY u.ticker, u.period_end ORDER BY abs(b.period_end - u.period_end), b.period_end) AS rn
    FROM u LEFT JOIN b ON b.ticker = u.ticker
)
SELECT ticker, period_end, bal AS nearest_balance_end, (bal - period_end)::BIGINT AS days_off
FROM pairs WHERE rn = 1
