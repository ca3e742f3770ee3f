-- Every panel row, plus one copy per matching duplicate edit tagged with its edit_id.
WITH p AS (
    SELECT *, CASE WHEN regexp_matches(quarter, '^[0-9]{4}Q[1-4]$') THEN CAST(substr(quarter, 1, 4) AS INTEGER) * 4 + CAST(substr(quarter, 6, 1) AS INTEGER) - 1 END AS qi FROM quarter_panel
), e AS (
    SELECT *, CASE WHEN regexp_matches(quarter_from, '^[0-9]{4}Q[1-4]$') THEN CAST(substr(quarter_from, 1, 4) AS INTEGER) * 4 + CAST(substr(quarter_from, 6, 1) AS INTEGER) - 1 END AS lo, CASE WHEN regexp_matches(quarter_to, '^[0-9]{4}Q[1-4]$') THEN CAST(substr(quarter_to, 1, 4) AS INTEGER) * 4 + CAST(substr(quarter_to, 6, 1) AS INTEGER) - 1 END AS hi FROM fault_edits
    WHERE action IN ('duplicate')
), m AS (
    SELECT p.*, e.edit_id, e.field, e.action, e.amount
    FROM p JOIN e ON p.ticker = e.ticker AND p.qi BETWEEN e.lo AND e.hi
)
SELECT line_no, ticker, quarter, revenue_mm, net_income_mm, total_equity_mm, total_assets_mm, shares_out_mm, eps_reported, quarter_end_price, 0::BIGINT AS copy_edit_id FROM quarter_panel
UNION ALL
SELECT line_no, ticker, quarter, revenue_mm, net_income_mm, total_equity_mm, total_assets_mm, shares_out_mm, eps_reported, quarter_end_price, edit_id::BIGINT AS copy_edit_id FROM m
