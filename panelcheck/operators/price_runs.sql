-- Runs of exactly equal consecutive quarter-end prices per company, with each row's run length.
WITH p AS (
    SELECT line_no, ticker, quarter, quarter_end_price,
           CASE WHEN isnan(quarter_end_price) THEN NULL ELSE quarter_end_price END AS px
    FROM quarter_panel
    WHERE ticker IS NOT NULL
), c AS (
    SELECT *,
        CASE WHEN px IS NOT NULL
                  AND px = lag(px) OVER (PARTITION BY ticker ORDER BY quarter ASC NULLS LAST, line_no)
             THEN 0 ELSE 1 END AS starts
    FROM p
), r AS (
    SELECT *,
        sum(starts) OVER (
            PARTITION BY ticker ORDER BY quarter ASC NULLS LAST, line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
        )::BIGINT AS run_no
    FROM c
)
SELECT line_no, ticker, quarter, quarter_end_price, run_no,
       count(*) OVER (PARTITION BY ticker, run_no)::BIGINT AS run_length
FROM r
