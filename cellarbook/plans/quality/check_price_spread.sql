-- Whether each snapshot has the two distinct prices that segmenting needs.
SELECT shop_id, period, count(price) AS n_products,
       min(price) AS min_price, max(price) AS max_price,
       CASE WHEN n_products = 0 THEN 'no_products'
            WHEN n_products = 1 THEN 'one_product'
            WHEN min_price = max_price THEN 'constant_price' END AS problem,
       problem IS NULL AS passed
FROM all_snapshots LEFT JOIN merge_sources USING (shop_id, period)
GROUP BY shop_id, period
