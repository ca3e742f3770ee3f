-- Every row of a run of at least 3 exactly equal consecutive prices, first flag per (ticker, quarter).
WITH p AS (
    SELECT *, CASE WHEN isnan(quarter_end_price) THEN NULL ELSE quarter_end_price END AS px
    FROM quarter_panel
    WHERE ticker IS NOT NULL
), c AS (
    SELECT
        *,
        CASE WHEN px IS NOT NULL
                  AND px = lag(px) OVER (PARTITION BY ticker ORDER BY quarter ASC NULLS LAST, line_no)
             THEN 0 ELSE 1 END AS starts
    FROM p
), r AS (
    SELECT
        *,
        sum(starts) OVER (
            PARTITION BY ticker ORDER BY quarter ASC NULLS LAST, line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
        ) AS run
    FROM c
), l AS (
    SELECT *, count(*) OVER (PARTITION BY ticker, run) AS run_length FROM r
), f AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, quarter ORDER BY line_no) AS rn
    FROM l
    WHERE run_length >= 3
)
SELECT
    line_no, ticker, quarter, revenue_mm, net_income_mm, total_equity_mm, total_assets_mm,
    shares_out_mm, eps_reported, quarter_end_price,
    'STALE_PRICE_FEED' AS exception_type,
    'Quarter-end price unchanged for >= 3 consecutive quarters — likely broken/stale data feed' AS reason
FROM f
WHERE rn = 1
