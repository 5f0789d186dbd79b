-- Clean ERP rows whose flags contradict their stock or the web shop, once per contradiction.
SELECT shop_id, period, product_id, finding, onsale_web, stock_quantity, stock_status
FROM (
    SELECT clean_erp.*, unnest([
        CASE WHEN stock_quantity < 0 THEN 'negative_stock' END,
        CASE WHEN stock_status = 'instock' AND stock_quantity <= 0 THEN 'instock_without_stock'
             WHEN stock_status = 'outofstock' AND stock_quantity > 0 THEN 'outofstock_with_stock'
        END,
        CASE WHEN onsale_web = 1 AND has_both IS NULL THEN 'onsale_but_export_absent'
             WHEN onsale_web = 1 AND id_web IS NULL THEN 'onsale_but_not_mapped'
             WHEN onsale_web = 1 AND sku IS NULL THEN 'onsale_but_not_online'
             WHEN onsale_web = 0 AND sku IS NOT NULL THEN 'online_but_not_onsale' END
    ]) AS finding
    FROM clean_erp
    LEFT JOIN (
        SELECT shop_id, period, true AS has_both FROM clean_web
        INTERSECT SELECT shop_id, period, true FROM clean_bridge
    ) USING (shop_id, period)
    LEFT JOIN (
        SELECT shop_id, period, product_id, id_web FROM clean_bridge
    ) USING (shop_id, period, product_id)
    LEFT JOIN (
        SELECT shop_id, period, product_id, sku FROM merge_sources
    ) USING (shop_id, period, product_id)
)
WHERE finding IS NOT NULL
