-- Matched cells multiplied by the product of every matching scale amount.
WITH p AS (
    SELECT *, CASE WHEN regexp_matches(quarter, '^[0-9]{4}Q[1-4]$') THEN CAST(substr(quarter, 1, 4) AS INTEGER) * 4 + CAST(substr(quarter, 6, 1) AS INTEGER) - 1 END AS qi FROM quarter_panel
), e AS (
    SELECT *, CASE WHEN regexp_matches(quarter_from, '^[0-9]{4}Q[1-4]$') THEN CAST(substr(quarter_from, 1, 4) AS INTEGER) * 4 + CAST(substr(quarter_from, 6, 1) AS INTEGER) - 1 END AS lo, CASE WHEN regexp_matches(quarter_to, '^[0-9]{4}Q[1-4]$') THEN CAST(substr(quarter_to, 1, 4) AS INTEGER) * 4 + CAST(substr(quarter_to, 6, 1) AS INTEGER) - 1 END AS hi FROM fault_edits
    WHERE action IN ('scale')
), m AS (
    SELECT p.*, e.edit_id, e.field, e.action, e.amount
    FROM p JOIN e ON p.ticker = e.ticker AND p.qi BETWEEN e.lo AND e.hi
), c AS (
    SELECT line_no,
        bool_or(field = 'revenue_mm') AS has_revenue_mm, product(CASE WHEN field = 'revenue_mm' THEN amount END) AS v_revenue_mm,
        bool_or(field = 'net_income_mm') AS has_net_income_mm, product(CASE WHEN field = 'net_income_mm' THEN amount END) AS v_net_income_mm,
        bool_or(field = 'total_equity_mm') AS has_total_equity_mm, product(CASE WHEN field = 'total_equity_mm' THEN amount END) AS v_total_equity_mm,
        bool_or(field = 'total_assets_mm') AS has_total_assets_mm, product(CASE WHEN field = 'total_assets_mm' THEN amount END) AS v_total_assets_mm,
        bool_or(field = 'shares_out_mm') AS has_shares_out_mm, product(CASE WHEN field = 'shares_out_mm' THEN amount END) AS v_shares_out_mm,
        bool_or(field = 'eps_reported') AS has_eps_reported, product(CASE WHEN field = 'eps_reported' THEN amount END) AS v_eps_reported,
        bool_or(field = 'quarter_end_price') AS has_quarter_end_price, product(CASE WHEN field = 'quarter_end_price' THEN amount END) AS v_quarter_end_price
    FROM m GROUP BY line_no
)
SELECT p.line_no, p.ticker, p.quarter,
    CASE WHEN coalesce(c.has_revenue_mm, false) THEN p.revenue_mm * c.v_revenue_mm ELSE p.revenue_mm END AS revenue_mm,
    CASE WHEN coalesce(c.has_net_income_mm, false) THEN p.net_income_mm * c.v_net_income_mm ELSE p.net_income_mm END AS net_income_mm,
    CASE WHEN coalesce(c.has_total_equity_mm, false) THEN p.total_equity_mm * c.v_total_equity_mm ELSE p.total_equity_mm END AS total_equity_mm,
    CASE WHEN coalesce(c.has_total_assets_mm, false) THEN p.total_assets_mm * c.v_total_assets_mm ELSE p.total_assets_mm END AS total_assets_mm,
    CASE WHEN coalesce(c.has_shares_out_mm, false) THEN p.shares_out_mm * c.v_shares_out_mm ELSE p.shares_out_mm END AS shares_out_mm,
    CASE WHEN coalesce(c.has_eps_reported, false) THEN p.eps_reported * c.v_eps_reported ELSE p.eps_reported END AS eps_reported,
    CASE WHEN coalesce(c.has_quarter_end_price, false) THEN p.quarter_end_price * c.v_quarter_end_price ELSE p.quarter_end_price END AS quarter_end_price
FROM quarter_panel p LEFT JOIN c ON c.line_no = p.line_no
