-- Panel rows missing (NULL or NaN) any required field, naming each missing field in order.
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
