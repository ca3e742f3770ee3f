-- Row count and exact distinct non-NULL tickers of the panel.
SELECT count(*)::BIGINT AS rows, count(DISTINCT ticker)::BIGINT AS tickers FROM quarter_panel
