-- The earliest product row of each SKU.
SELECT DISTINCT ON (shop_id, period, sku)
       shop_id, period, sku, * EXCLUDE (shop_id, period, sku, landed_at)
FROM web_product_rows
ORDER BY src_row
