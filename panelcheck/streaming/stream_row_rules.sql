-- Row-rule flags appended from the panel stream: once drained, the three row-local rules.
SELECT line_no, ticker, quarter, exception_type, reason FROM (
    SELECT
        *,
        'MISSING_FIELD' AS exception_type,
        'Missing value(s) in: [' || concat_ws(', ',
            CASE WHEN revenue_mm IS NULL OR isnan(revenue_mm) THEN '''revenue_mm''' END,
            CASE WHEN net_income_mm IS NULL OR isnan(net_income_mm) THEN '''net_income_mm''' END,
            CASE WHEN total_equity_mm IS NULL OR isnan(total_equity_mm) THEN '''total_equity_mm''' END,
            CASE WHEN total_assets_mm IS NULL OR isnan(total_assets_mm) THEN '''total_assets_mm''' END
        ) || ']' AS reason
    FROM quarter_panel
    WHERE revenue_mm IS NULL OR isnan(revenue_mm)
       OR net_income_mm IS NULL OR isnan(net_income_mm)
       OR total_equity_mm IS NULL OR isnan(total_equity_mm)
       OR total_assets_mm IS NULL OR isnan(total_assets_mm)
)
UNION ALL
SELECT line_no, ticker, quarter, exception_type, reason FROM (
    SELECT
        *,
        'NEGATIVE_EQUITY_OR_REVENUE' AS exception_type,
        CASE WHEN total_equity_mm < 0
             THEN 'Negative total equity (' || printf('%.1f', total_equity_mm) || 'mm)'
             ELSE 'Negative revenue (' || printf('%.1f', revenue_mm) || 'mm)'
        END AS reason
    FROM quarter_panel
    WHERE (total_equity_mm < 0 AND NOT isnan(total_equity_mm)) OR (revenue_mm < 0 AND NOT isnan(revenue_mm))
)
UNION ALL
SELECT line_no, ticker, quarter, exception_type, reason FROM (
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
    SELECT
        *,
        'EPS_RECONCILIATION_MISMATCH' AS exception_type,
        'Reported EPS ' || printf('%.2f', eps_reported) || ' vs. computed ' || printf('%.2f', eps_computed)
            || ' (net income / shares out) — ' || printf('%.1f', 100 * eps_diff_pct) || '% mismatch' AS reason
    FROM d
    WHERE eps_diff_pct > 0.02
)
