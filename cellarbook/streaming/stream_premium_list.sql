-- The products that are premium once all rows are in.
SELECT shop_id, period, product_id, sku, product_name, price, z_score
FROM segment_products
WHERE segment = 'premium'
