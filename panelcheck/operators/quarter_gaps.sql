-- Calendar quarters missing between each company's first and last well-formed quarter.
WITH q AS (
    SELECT ticker, quarter,
        CAST(substr(quarter, 1, 4) AS INTEGER) * 4 + CAST(substr(quarter, 6, 1) AS INTEGER) - 1 AS idx
    FROM quarter_panel
    WHERE ticker IS NOT NULL AND regexp_matches(quarter, '^[0-9]{4}Q[1-4]$')
), per AS (
    SELECT ticker, min(quarter) AS first_quarter, max(quarter) AS last_quarter, count(*)::BIGINT AS rows,
        count(DISTINCT quarter)::BIGINT AS distinct_quarters, min(idx) AS lo, max(idx) AS hi,
        list(DISTINCT quarter) AS present
    FROM q GROUP BY ticker
), m AS (
    SELECT ticker, first_quarter, last_quarter, rows, distinct_quarters,
        list_filter(
            list_transform(range(lo, hi + 1), lambda i: lpad(CAST(i // 4 AS VARCHAR), 4, '0') || 'Q' || CAST(i % 4 + 1 AS VARCHAR)),
            lambda x: NOT list_contains(present, x)
        ) AS missing_quarters
    FROM per
)
SELECT *, len(missing_quarters)::BIGINT AS gap_count FROM m
