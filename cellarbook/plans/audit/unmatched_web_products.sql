-- Web products that are in no merged row.
SELECT shop_id, period, sku, post_title AS product_name, total_sales,
       if(count(product_id) = 0, 'no_mapping', 'no_erp_row') AS reason,
       min(product_id) AS mapped_product_id
FROM clean_web
ANTI JOIN merge_sources USING (shop_id, period, sku)
LEFT JOIN (SELECT *, id_web AS sku FROM clean_bridge) USING (shop_id, period, sku)
GROUP BY shop_id, period, sku, post_title, total_sales
