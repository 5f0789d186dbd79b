-- Every raw row that cleaning drops, with the reason.
WITH judged AS (
    SELECT export_kind, src_row, shop_id, period,
           max(cell) FILTER (column_name IN ('product_id', 'sku')) AS key_text,
           CASE WHEN count(cell) = 0 THEN 'blank'
                WHEN key_text IS NULL THEN 'no_key'
                WHEN export_kind = 'erp' AND count(cell) < count(*) THEN 'incomplete'
                WHEN export_kind = 'web'
                     AND count(*) FILTER (column_name = 'post_type' AND cell = 'product') = 0
                THEN 'not_product' END AS fault
    FROM export_cells
    GROUP BY export_kind, src_row, shop_id, period
)
SELECT export_kind, src_row, shop_id, period, coalesce(fault, 'duplicate') AS reason,
       CASE WHEN fault IS NULL THEN min(src_row) OVER copies END AS kept_src_row
FROM judged
WINDOW copies AS (PARTITION BY export_kind, shop_id, period, key_text, fault)
QUALIFY src_row IS DISTINCT FROM kept_src_row
