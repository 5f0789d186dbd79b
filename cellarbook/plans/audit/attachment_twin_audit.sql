-- SKUs that are not one product with one attachment of the same sales.
SELECT shop_id, period, sku,
       CASE WHEN n_products = 0 THEN 'orphan'
            WHEN n_attachments = 0 THEN 'no_twin'
            WHEN product_sales IS DISTINCT FROM attachment_sales THEN 'sales_differ'
            WHEN n_attachments > 1 THEN 'several_twins' END AS finding,
       n_products, n_attachments, product_sales, attachment_sales
FROM (
    SELECT shop_id, period, sku,
           count(*) FILTER (post_type = 'product') AS n_products,
           count(*) FILTER (post_type = 'attachment') AS n_attachments,
           first(total_sales ORDER BY src_row) FILTER (post_type = 'product') AS product_sales,
           first(total_sales ORDER BY src_row) FILTER (post_type = 'attachment') AS attachment_sales
    FROM web_export
    WHERE sku IS NOT NULL AND post_type IN ('product', 'attachment')
    GROUP BY shop_id, period, sku
)
WHERE finding IS NOT NULL
