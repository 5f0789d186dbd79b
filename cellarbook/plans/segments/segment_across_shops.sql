-- Each product's own segment, and its segment among all shops' prices of the month.
SELECT shop_id, period, product_id, price, segment, round(wide, 6) + 0 AS overall_z,
       CASE WHEN round(wide, 9) > 2 THEN 'premium'
            WHEN wide IS NOT NULL THEN 'ordinary' END AS overall_segment
FROM (
    SELECT *, CASE WHEN min(price) OVER pool < max(price) OVER pool
                   THEN (price - avg(price) OVER pool) / stddev_samp(price) OVER pool END AS wide
    FROM scored_products
    WINDOW pool AS (PARTITION BY period)
)
