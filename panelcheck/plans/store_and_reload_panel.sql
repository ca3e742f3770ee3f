-- The panel read back from its stored table: every row and value unchanged.
SELECT * FROM quarter_panel
