-- The panel read back from its CSV export: every row and value unchanged.
SELECT * FROM quarter_panel
