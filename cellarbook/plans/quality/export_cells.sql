-- One row per raw row and business column, with the value as text, or null if it is missing.
SELECT 'erp' AS export_kind, *
FROM (
    SELECT src_row, shop_id, period, COLUMNS(* EXCLUDE (src_row, shop_id, period, landed_at))::TEXT
    FROM (SELECT * REPLACE (if(isnan(price), NULL, price + 0) AS price) FROM erp_export)
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (src_row, shop_id, period))))
UNION ALL
SELECT 'bridge', *
FROM (SELECT src_row, shop_id, period, product_id::TEXT AS product_id, id_web FROM bridge_export)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (product_id, id_web))
UNION ALL
SELECT 'web', *
FROM (
    SELECT src_row, shop_id, period, COLUMNS(* EXCLUDE (src_row, shop_id, period, landed_at))::TEXT
    FROM (
        SELECT * REPLACE (if(isnan(average_rating), NULL, average_rating + 0) AS average_rating)
        FROM web_export
    )
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (src_row, shop_id, period))))
