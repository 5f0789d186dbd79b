-- The latest merged state of every product.
SELECT DISTINCT ON (shop_id, product_id)
       shop_id, product_id, sku, product_name, price, stock_quantity, total_sales,
       min(period) OVER (PARTITION BY shop_id, product_id) AS first_period,
       period AS last_period, period = max(period) OVER (PARTITION BY shop_id) AS is_current
FROM merge_sources
ORDER BY period DESC
