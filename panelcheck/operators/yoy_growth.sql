-- Each row's revenue growth over four rows of its company's series, revenue forward-filled.
WITH s AS (
    SELECT
        line_no, ticker, quarter,
        last_value(CASE WHEN isnan(revenue_mm) THEN NULL ELSE revenue_mm END IGNORE NULLS) OVER (
            PARTITION BY ticker ORDER BY quarter ASC NULLS LAST, line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
        ) AS revenue_filled
    FROM quarter_panel
    WHERE ticker IS NOT NULL
), g AS (
    SELECT *, lag(revenue_filled, 4) OVER (PARTITION BY ticker ORDER BY quarter ASC NULLS LAST, line_no) AS base FROM s
)
SELECT
    line_no, ticker, quarter, revenue_filled,
    CASE
        WHEN revenue_filled IS NULL OR base IS NULL THEN NULL
        WHEN base = 0 THEN CASE WHEN revenue_filled = 0 THEN NULL ELSE sign(revenue_filled) * 'inf'::DOUBLE END
        ELSE revenue_filled / base
    END - 1 AS revenue_yoy
FROM g
