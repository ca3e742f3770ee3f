-- Rows with negative equity or revenue; equity is named first when both are negative.
SELECT
    *,
    'NEGATIVE_EQUITY_OR_REVENUE' AS exception_type,
    CASE WHEN total_equity_mm < 0
         THEN 'Negative total equity (' || printf('%.1f', total_equity_mm) || 'mm)'
         ELSE 'Negative revenue (' || printf('%.1f', revenue_mm) || 'mm)'
    END AS reason
FROM quarter_panel
WHERE (total_equity_mm < 0 AND NOT isnan(total_equity_mm)) OR (revenue_mm < 0 AND NOT isnan(revenue_mm))
