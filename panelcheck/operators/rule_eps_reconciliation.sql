-- Rows whose reported EPS differs from net income / shares by more than 2%, with IEEE division.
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
