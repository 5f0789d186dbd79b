-- How far five candidate keys are from being unique in the raw exports.
SELECT shop_id, period, key_name, sum(copies)::BIGINT AS n_rows,
       sum(if(list_count(parts) < len(parts), copies, 0))::BIGINT AS n_null_keys,
       sum(copies - 1)::BIGINT AS n_surplus, max(copies) AS max_copies, n_surplus = 0 AS is_unique
FROM (
    SELECT shop_id, period, key_name, parts, count(*) AS copies
    FROM (
        SELECT shop_id, period, 'erp.product_id' AS key_name, [product_id::TEXT] AS parts
        FROM erp_export
        UNION ALL SELECT shop_id, period, 'bridge.product_id', [product_id::TEXT] FROM bridge_export
        UNION ALL SELECT shop_id, period, 'bridge.id_web', [id_web] FROM bridge_export
        UNION ALL SELECT shop_id, period, 'web.sku', [sku] FROM web_export
        UNION ALL SELECT shop_id, period, 'web.sku+post_type', [sku, post_type] FROM web_export
    )
    GROUP BY shop_id, period, key_name, parts
)
GROUP BY shop_id, period, key_name
