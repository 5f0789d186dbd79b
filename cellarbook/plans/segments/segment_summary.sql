-- The statistics and the segment sizes of each snapshot.
SELECT shop_id, period, count(*) AS n_products, avg(price) AS mean_price,
       CASE WHEN count(z) > 0 THEN stddev_samp(price) WHEN count(*) > 1 THEN 0 END AS std_price,
       CASE WHEN count(z) > 0 THEN avg(price) + 2 * stddev_samp(price) END AS premium_above,
       count(*) FILTER (segment = 'premium') AS n_premium,
       count(*) FILTER (segment = 'ordinary') AS n_ordinary
FROM scored_products
GROUP BY shop_id, period
