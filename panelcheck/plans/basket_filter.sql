-- Income rows whose ticker is exactly a basket ticker; repeated basket rows do not multiply rows.
SELECT * FROM income_items WHERE ticker IN (SELECT ticker FROM basket)
