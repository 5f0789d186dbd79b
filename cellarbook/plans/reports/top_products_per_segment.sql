-- The ten best earners of each segment of each snapshot.
SELECT shop_id, period, segment,
       row_number() OVER (
           PARTITION BY shop_id, period, segment ORDER BY revenue DESC, product_id
       )::INTEGER AS revenue_rank,
       product_id, sku, product_name, revenue
FROM segment_products
WHERE segment IS NOT NULL AND revenue IS NOT NULL
QUALIFY revenue_rank <= 10
