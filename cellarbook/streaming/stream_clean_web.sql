-- The earliest product row of each SKU, with its copies and its last arrival.
SELECT shop_id, period, sku, src_row, post_title, total_sales, n_copies, last_landed_at
FROM clean_web
JOIN (
    SELECT shop_id, period, sku, count(*) AS n_copies, max(landed_at) AS last_landed_at
    FROM web_product_rows GROUP BY shop_id, period, sku
) USING (shop_id, period, sku)
