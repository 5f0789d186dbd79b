-- SKUs that merge with several products, and the revenue counted too often.
SELECT shop_id, period, sku, count(*) AS n_products, min(product_id) AS first_product_id,
       total_sales, sum(cents) / 100 AS counted_revenue,
       sum(cents) FILTER (place > 1) / 100 AS surplus_revenue
FROM (
    SELECT *, row_number() OVER (PARTITION BY shop_id, period, sku ORDER BY product_id) AS place
    FROM revenue_in_cents
)
GROUP BY shop_id, period, sku, total_sales
HAVING n_products > 1
