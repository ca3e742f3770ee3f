-- Every copy of a (ticker, quarter) key that occurs on more than one panel line; NULL matches NULL.
SELECT
    * EXCLUDE (copies),
    'DUPLICATE_ROW' AS exception_type,
    'Duplicate (ticker, quarter) record found in source data' AS reason
FROM (SELECT *, count(*) OVER (PARTITION BY ticker, quarter) AS copies FROM quarter_panel)
WHERE copies > 1
