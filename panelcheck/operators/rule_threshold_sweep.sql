-- Flag counts of the growth, stale-price and EPS rules over a grid of thresholds.
WITH s AS (
    SELECT *,
        last_value(CASE WHEN isnan(revenue_mm) THEN NULL ELSE revenue_mm END IGNORE NULLS) OVER (
            PARTITION BY ticker ORDER BY quarter ASC NULLS LAST, line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
        ) AS filled,
        CASE WHEN isnan(quarter_end_price) THEN NULL ELSE quarter_end_price END AS px
    FROM quarter_panel
    WHERE ticker IS NOT NULL
), g AS (
    SELECT *, lag(filled, 4) OVER o AS base,
        CASE WHEN px IS NOT NULL AND px = lag(px) OVER o THEN 0 ELSE 1 END AS starts
    FROM s
    WINDOW o AS (PARTITION BY ticker ORDER BY quarter ASC NULLS LAST, line_no)
), y AS (
    SELECT *,
        CASE
            WHEN filled IS NULL OR base IS NULL THEN NULL
            WHEN base = 0 THEN CASE WHEN filled = 0 THEN NULL ELSE sign(filled) * 'inf'::DOUBLE END
            ELSE filled / base
        END - 1 AS revenue_yoy,
        sum(starts) OVER (PARTITION BY ticker ORDER BY quarter ASC NULLS LAST, line_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM g
), st AS (
    SELECT *,
        count(revenue_yoy) OVER t AS n, avg(revenue_yoy) OVER t AS mu, stddev_samp(revenue_yoy) OVER t AS sd,
        max(CASE WHEN abs(revenue_yoy) = 'inf'::DOUBLE THEN 1 ELSE 0 END) OVER t AS has_inf,
        count(*) OVER (PARTITION BY ticker, run) AS run_length
    FROM y
    WINDOW t AS (PARTITION BY ticker)
), yoy AS (
    SELECT 'YOY_GROWTH_OUTLIER' AS exception_type, k AS threshold,
        (SELECT count(*) FROM st WHERE n >= 4 AND has_inf = 0 AND sd > 0 AND abs(revenue_yoy - mu) > k * sd)::BIGINT AS flags
    FROM (VALUES (2.0::DOUBLE), (2.5), (3.0), (3.5), (4.0)) v(k)
), stale AS (
    SELECT 'STALE_PRICE_FEED' AS exception_type, m::DOUBLE AS threshold,
        (SELECT count(*) FROM (SELECT DISTINCT ticker, quarter FROM st WHERE run_length >= greatest(m, 2)))::BIGINT AS flags
    FROM (VALUES (2), (3), (4), (5), (6)) v(m)
), eps AS (
    SELECT 'EPS_RECONCILIATION_MISMATCH' AS exception_type, t AS threshold,
        (SELECT count(*) FROM (
            WITH c AS (
                SELECT
                    *,
                    CASE
                        WHEN net_income_mm IS NULL OR isnan(net_income_mm) OR shares_out_mm IS NULL OR isnan(shares_out_mm) THEN NULL
                        WHEN shares_out_mm = 0 THEN CASE WHEN net_income_mm = 0 THEN NULL ELSE sign(net_income_mm) * 'inf'::DOUBLE END
                        ELSE net_income_mm / shares_out_mm
                    END AS eps_computed
                FROM quarter_panel
            ), d AS (
                SELECT
                    *,
                    CASE
                        WHEN eps_reported IS NULL OR isnan(eps_reported) OR eps_computed IS NULL THEN NULL
                        WHEN abs(eps_computed) = 0 THEN CASE WHEN abs(eps_reported - eps_computed) = 0 THEN NULL ELSE 'inf'::DOUBLE END
                        WHEN isnan(abs(eps_reported - eps_computed) / abs(eps_computed)) THEN NULL
                        ELSE abs(eps_reported - eps_computed) / abs(eps_computed)
                    END AS eps_diff_pct
                FROM c
            )
            SELECT eps_diff_pct FROM d
         ) WHERE eps_diff_pct > t)::BIGINT AS flags
    FROM (VALUES (0.01::DOUBLE), (0.02), (0.05), (0.10), (0.25)) v(t)
)
SELECT * FROM yoy UNION ALL SELECT * FROM stale UNION ALL SELECT * FROM eps
