-- The stored panel after merging one delivery: per (ticker, quarter) with both set, the highest line_no.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, quarter ORDER BY line_no DESC) AS rn
    FROM quarter_panel
    WHERE ticker IS NOT NULL AND quarter IS NOT NULL
)
WHERE rn = 1
