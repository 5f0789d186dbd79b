-- The snapshots found in any export.
SELECT DISTINCT shop_id, period FROM export_arrivals
