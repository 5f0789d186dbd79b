-- Keys whose usable rows disagree.
SELECT export_kind, shop_id, period, key_text, count(*) AS n_rows,
       count(DISTINCT content) AS n_versions, min(src_row) AS kept_src_row
FROM (
    SELECT 'erp' AS export_kind, shop_id, period, product_id::TEXT AS key_text, src_row,
           [onsale_web::TEXT, (price + 0)::TEXT, stock_quantity::TEXT, stock_status] AS content
    FROM complete_erp_rows
    UNION ALL
    SELECT 'bridge', shop_id, period, product_id::TEXT, src_row, [id_web]
    FROM bridge_export WHERE product_id IS NOT NULL
    UNION ALL
    SELECT 'web', shop_id, period, sku, src_row, [post_title, total_sales::TEXT]
    FROM web_product_rows
)
GROUP BY export_kind, shop_id, period, key_text
HAVING n_versions > 1
