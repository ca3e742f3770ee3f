-- Reported EPS per period: diluted, or basic when the company never reports diluted or reports exactly zero.
WITH v AS (
    SELECT *,
        CASE WHEN regexp_matches(trim(value, E' \t\n\r\f\v'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN CAST(trim(value, E' \t\n\r\f\v') AS DOUBLE) END AS parsed
    FROM income_items
), pick AS (
    SELECT ticker, period_end, item, parsed,
        row_number() OVER (PARTITION BY ticker, period_end, item ORDER BY received_at DESC, parsed DESC NULLS LAST) AS rn
    FROM v
), per AS (
    SELECT k.ticker, k.period_end,
        max(CASE WHEN p.item = 'Diluted EPS' THEN p.parsed END) AS diluted,
        max(CASE WHEN p.item = 'Basic EPS' THEN p.parsed END) AS basic,
        bool_or(d.ticker IS NOT NULL) AS has_diluted
    FROM (SELECT DISTINCT ticker, period_end FROM income_items) k
    LEFT JOIN pick p ON p.ticker = k.ticker AND p.period_end = k.period_end AND p.rn = 1
    LEFT JOIN (SELECT DISTINCT ticker FROM income_items WHERE item = 'Diluted EPS') d ON d.ticker = k.ticker
    GROUP BY k.ticker, k.period_end
)
SELECT ticker, period_end,
    CASE WHEN NOT has_diluted OR coalesce(diluted = 0, false) THEN basic ELSE diluted END AS eps_reported,
    NOT has_diluted OR coalesce(diluted = 0, false) AS used_basic
FROM per
