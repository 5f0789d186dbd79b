-- The totals of the snapshots that have merged rows.
SELECT * FROM total_revenue WHERE n_products > 0
