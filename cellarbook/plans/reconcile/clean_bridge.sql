-- The earliest mapping of each product.
SELECT DISTINCT ON (shop_id, period, product_id) shop_id, period, product_id, src_row, id_web
FROM bridge_export
WHERE product_id IS NOT NULL
ORDER BY src_row
