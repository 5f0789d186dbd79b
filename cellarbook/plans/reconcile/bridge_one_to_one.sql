-- Links that come first both for their product and for their SKU.
SELECT shop_id, period, product_id, id_web, src_row
FROM bridge_export
WHERE product_id IS NOT NULL AND id_web IS NOT NULL
QUALIFY src_row = min(src_row) OVER (PARTITION BY shop_id, period, product_id)
    AND src_row = first(src_row) OVER (
        PARTITION BY shop_id, period, id_web ORDER BY product_id, src_row
    )
