-- Equity and total assets per (ticker, period_end): latest delivery wins, ties to the largest value.
WITH v AS (
    SELECT *,
        CASE WHEN regexp_matches(trim(value, E' \t\n\r\f\v'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN CAST(trim(value, E' \t\n\r\f\v') AS DOUBLE) END AS parsed
    FROM balance_items
), pick AS (
    SELECT ticker, period_end, item, parsed,
        row_number() OVER (
            PARTITION BY ticker, period_end, item
            ORDER BY received_at DESC, parsed DESC NULLS LAST
        ) AS rn
    FROM v
), keys AS (
    SELECT DISTINCT ticker, period_end FROM balance_items
)
SELECT
    k.ticker, k.period_end,
    max(CASE WHEN p.item = 'Stockholders Equity' THEN p.parsed END) AS total_equity,
    max(CASE WHEN p.item = 'Total Assets' THEN p.parsed END) AS total_assets
FROM keys k
LEFT JOIN pick p ON p.ticker = k.ticker AND p.period_end = k.period_end AND p.rn = 1
GROUP BY k.ticker, k.period_end
