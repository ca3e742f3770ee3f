-- Quarters whose four-row revenue growth is more than 3 sample deviations from the company's mean growth.
WITH s AS (
    SELECT
        *,
        last_value(CASE WHEN isnan(revenue_mm) THEN NULL ELSE revenue_mm END IGNORE NULLS) OVER (
            PARTITION BY ticker ORDER BY quarter ASC NULLS LAST, line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
        ) AS filled
    FROM quarter_panel
    WHERE ticker IS NOT NULL
), g AS (
    SELECT *, lag(filled, 4) OVER (PARTITION BY ticker ORDER BY quarter ASC NULLS LAST, line_no) AS base FROM s
), y AS (
    SELECT
        *,
        CASE
            WHEN filled IS NULL OR base IS NULL THEN NULL
            WHEN base = 0 THEN CASE WHEN filled = 0 THEN NULL ELSE sign(filled) * 'inf'::DOUBLE END
            ELSE filled / base
        END - 1 AS revenue_yoy
    FROM g
), st AS (
    SELECT
        *,
        count(revenue_yoy) OVER t AS n,
        avg(revenue_yoy) OVER t AS mu,
        stddev_samp(revenue_yoy) OVER t AS sd,
        max(CASE WHEN abs(revenue_yoy) = 'inf'::DOUBLE THEN 1 ELSE 0 END) OVER t AS has_inf
    FROM y
    WINDOW t AS (PARTITION BY ticker)
)
SELECT
    line_no, ticker, quarter, revenue_mm, net_income_mm, total_equity_mm, total_assets_mm,
    shares_out_mm, eps_reported, quarter_end_price, revenue_yoy,
    'YOY_GROWTH_OUTLIER' AS exception_type,
    'Revenue YoY growth of ' || printf('%.1f', 100 * revenue_yoy)
        || '% is a >3-std-dev outlier vs. this company''s own history' AS reason
FROM st
WHERE n >= 4 AND has_inf = 0 AND sd > 0 AND abs(revenue_yoy - mu) > 3 * sd
