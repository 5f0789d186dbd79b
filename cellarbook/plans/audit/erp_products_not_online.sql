-- ERP products that are in no merged row.
SELECT shop_id, period, product_id, onsale_web, price, stock_quantity, id_web,
       CASE WHEN clean_bridge.src_row IS NULL THEN 'no_bridge_row'
            WHEN id_web IS NULL THEN 'no_web_id' ELSE 'not_on_web' END AS reason
FROM clean_erp
ANTI JOIN merge_sources USING (shop_id, period, product_id)
LEFT JOIN clean_bridge USING (shop_id, period, product_id)
