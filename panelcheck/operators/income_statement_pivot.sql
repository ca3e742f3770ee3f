-- Revenue, net income and both EPS figures per (ticker, period_end): latest delivery wins, ties to the largest value.
WITH v AS (
    SELECT *,
        CASE WHEN regexp_matches(trim(value, E' \t\n\r\f\v'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN CAST(trim(value, E' \t\n\r\f\v') AS DOUBLE) END AS parsed
    FROM income_items
), pick AS (
    SELECT ticker, period_end, item, parsed,
        row_number() OVER (
            PARTITION BY ticker, period_end, item
            ORDER BY received_at DESC, parsed DESC NULLS LAST
        ) AS rn
    FROM v
), keys AS (
    SELECT DISTINCT ticker, period_end FROM income_items
), diluted AS (
    SELECT DISTINCT ticker FROM income_items WHERE item = 'Diluted EPS'
)
SELECT
    k.ticker, k.period_end,
    max(CASE WHEN p.item = 'Total Revenue' THEN p.parsed END) AS revenue,
    max(CASE WHEN p.item = 'Net Income' THEN p.parsed END) AS net_income,
    max(CASE WHEN p.item = 'Diluted EPS' THEN p.parsed END) AS diluted_eps,
    max(CASE WHEN p.item = 'Basic EPS' THEN p.parsed END) AS basic_eps,
    d.ticker IS NOT NULL AS has_diluted
FROM keys k
LEFT JOIN pick p ON p.ticker = k.ticker AND p.period_end = k.period_end AND p.rn = 1
LEFT JOIN diluted d ON d.ticker = k.ticker
GROUP BY k.ticker, k.period_end, d.ticker
