-- Each income period with its company's current share count in millions (latest snapshot; NULL, NaN or 0 give NULL).
WITH s AS (
    SELECT ticker, CASE WHEN isnan(shares_outstanding) THEN NULL ELSE shares_outstanding END AS sh, fetched_at
    FROM company_info
), cur AS (
    SELECT ticker, sh, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, sh DESC NULLS LAST) AS rn FROM s
)
SELECT p.ticker, p.period_end, CASE WHEN c.sh <> 0 THEN c.sh / 1e6 END AS shares_out_mm
FROM (SELECT DISTINCT ticker, period_end FROM income_items) p
LEFT JOIN cur c ON c.ticker = p.ticker AND c.rn = 1
