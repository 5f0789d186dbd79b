-- The eleven checks of the clean exports, for every snapshot.
WITH cells AS (
    SELECT shop_id, period, 'erp' AS export_kind,
           unnest(['product_id', 'onsale_web', 'price', 'stock_quantity',
                   'stock_status']) AS subject,
           unnest([product_id::TEXT, onsale_web::TEXT, price::TEXT, stock_quantity::TEXT,
                   stock_status]) AS cell
    FROM clean_erp
    UNION ALL SELECT shop_id, period, 'bridge', 'product_id', product_id::TEXT FROM clean_bridge
    UNION ALL SELECT shop_id, period, 'web', 'sku', sku FROM clean_web
    UNION ALL SELECT shop_id, period, 'web', 'total_sales', total_sales::TEXT FROM clean_web
), checks(export_kind, check_name, subject) AS (VALUES
    ('erp', 'unique', 'product_id'), ('erp', 'not_null', 'product_id'),
    ('erp', 'not_null', 'onsale_web'), ('erp', 'not_null', 'price'),
    ('erp', 'not_null', 'stock_quantity'), ('erp', 'not_null', 'stock_status'),
    ('bridge', 'unique', 'product_id'), ('bridge', 'not_null', 'product_id'),
    ('web', 'unique', 'sku'), ('web', 'not_null', 'sku'), ('web', 'not_null', 'total_sales')
)
SELECT shop_id, period, export_kind, check_name, subject, count(cells.subject) AS n_rows,
       n_rows - if(check_name = 'unique', count(DISTINCT cell), count(cell)) AS n_bad,
       n_bad = 0 AS passed
FROM (SELECT * FROM all_snapshots, checks)
LEFT JOIN cells USING (shop_id, period, export_kind, subject)
GROUP BY shop_id, period, export_kind, check_name, subject
