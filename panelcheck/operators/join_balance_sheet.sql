-- Income periods with equity and assets from the balance sheet of exactly the same period end.
WITH vi AS (
    SELECT *,
        CASE WHEN regexp_matches(trim(value, E' \t\n\r\f\v'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN CAST(trim(value, E' \t\n\r\f\v') AS DOUBLE) END AS parsed
    FROM income_items
), vb AS (
    SELECT *,
        CASE WHEN regexp_matches(trim(value, E' \t\n\r\f\v'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN CAST(trim(value, E' \t\n\r\f\v') AS DOUBLE) END AS parsed
    FROM balance_items
), pi AS (
    SELECT ticker, period_end, item, parsed,
        row_number() OVER (PARTITION BY ticker, period_end, item ORDER BY received_at DESC, parsed DESC NULLS LAST) AS rn
    FROM vi
), pb AS (
    SELECT ticker, period_end, item, parsed,
        row_number() OVER (PARTITION BY ticker, period_end, item ORDER BY received_at DESC, parsed DESC NULLS LAST) AS rn
    FROM vb
), i AS (
    SELECT k.ticker, k.period_end,
        max(CASE WHEN p.item = 'Total Revenue' THEN p.parsed END) AS revenue,
        max(CASE WHEN p.item = 'Net Income' THEN p.parsed END) AS net_income
    FROM (SELECT DISTINCT ticker, period_end FROM income_items) k
    LEFT JOIN pi p ON p.ticker = k.ticker AND p.period_end = k.period_end AND p.rn = 1
    GROUP BY k.ticker, k.period_end
), b AS (
    SELECT ticker, period_end,
        max(CASE WHEN item = 'Stockholders Equity' THEN parsed END) AS total_equity,
        max(CASE WHEN item = 'Total Assets' THEN parsed END) AS total_assets
    FROM pb WHERE rn = 1 GROUP BY ticker, period_end
)
SELECT i.ticker, i.period_end, i.revenue, i.net_income, b.total_equity, b.total_assets
FROM i LEFT JOIN b ON b.ticker = i.ticker AND b.period_end = i.period_end
