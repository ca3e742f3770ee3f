-- Consecutive company-fact snapshots whose share count moved by a split-like ratio.
WITH s AS (
    SELECT ticker, fetched_at, max(CASE WHEN isnan(shares_outstanding) THEN NULL ELSE shares_outstanding END) AS shares
    FROM company_info
    GROUP BY ticker, fetched_at
), l AS (
    SELECT ticker, lag(fetched_at) OVER w AS prev_fetched_at, fetched_at, lag(shares) OVER w AS prev_shares, shares
    FROM s
    WINDOW w AS (PARTITION BY ticker ORDER BY fetched_at)
)
SELECT ticker, prev_fetched_at, fetched_at, prev_shares, shares, shares / prev_shares AS ratio
FROM l
WHERE prev_fetched_at IS NOT NULL AND shares > 0 AND prev_shares > 0
  AND (shares / prev_shares >= 1.5 OR shares / prev_shares <= 2.0 / 3.0)
