-- Products, units and revenue of every snapshot.
SELECT shop_id, period, count(product_id) AS n_products,
       CAST(coalesce(sum(total_sales), 0) AS BIGINT) AS n_units,
       coalesce(sum(cents), 0) / 100 AS total_revenue
FROM all_snapshots LEFT JOIN revenue_in_cents USING (shop_id, period)
GROUP BY shop_id, period
