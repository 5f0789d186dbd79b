-- The premium list of each snapshot at five thresholds.
SELECT shop_id, period, threshold,
       count(*) FILTER (round(z, 9) > threshold) AS n_premium,
       coalesce(sum(cents) FILTER (round(z, 9) > threshold), 0) / 100 AS premium_revenue,
       min(price) FILTER (round(z, 9) > threshold) AS lowest_price
FROM (SELECT *, unnest([1, 1.5, 2, 2.5, 3]::DOUBLE[]) AS threshold FROM scored_products)
WHERE z IS NOT NULL
GROUP BY shop_id, period, threshold
