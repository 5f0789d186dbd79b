-- Both campaign lists, with each row's place by falling price.
SELECT shop_id, period, segment,
       row_number() OVER (
           PARTITION BY shop_id, period, segment ORDER BY price DESC, product_id
       ) AS list_position,
       product_id, nullif(sku, '') AS sku, nullif(product_name, '') AS product_name,
       price, total_sales, revenue, z_score
FROM segment_products
WHERE segment IS NOT NULL
