-- Statement lines delivered with two or more distinct parsed values, with the first and latest value.
WITH l AS (
    SELECT 'income_items' AS feed, * FROM income_items
    UNION ALL
    SELECT 'balance_items' AS feed, * FROM balance_items
), v AS (
    SELECT feed, ticker, period_end, item, received_at,
        CASE WHEN regexp_matches(trim(value, E' \t\n\r\f\v'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN CAST(trim(value, E' \t\n\r\f\v') AS DOUBLE) END AS parsed
    FROM l
), r AS (
    SELECT *,
        row_number() OVER (PARTITION BY feed, ticker, period_end, item ORDER BY received_at ASC, parsed ASC) AS first_rn,
        row_number() OVER (PARTITION BY feed, ticker, period_end, item ORDER BY received_at DESC, parsed DESC) AS last_rn
    FROM v
    WHERE parsed IS NOT NULL
)
SELECT feed, ticker, period_end, item,
    count(DISTINCT parsed)::BIGINT AS n_values,
    max(CASE WHEN first_rn = 1 THEN parsed END) AS first_value,
    max(CASE WHEN last_rn = 1 THEN parsed END) AS last_value,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM r
GROUP BY feed, ticker, period_end, item
HAVING count(DISTINCT parsed) >= 2
