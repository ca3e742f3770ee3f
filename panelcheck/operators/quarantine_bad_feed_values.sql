-- Statement rows whose value text is neither NULL, 'NaN' nor a plain or scientific number.
WITH l AS (
    SELECT 'income_items' AS feed, * FROM income_items
    UNION ALL
    SELECT 'balance_items' AS feed, * FROM balance_items
)
SELECT feed, ticker, period_end, item, value, received_at,
       coalesce(item IN ('Total Revenue', 'Net Income', 'Diluted EPS', 'Basic EPS', 'Stockholders Equity', 'Total Assets'), false) AS used_item
FROM l
WHERE value IS NOT NULL
  AND trim(value, E' \t\n\r\f\v') <> 'NaN'
  AND NOT regexp_matches(trim(value, E' \t\n\r\f\v'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
