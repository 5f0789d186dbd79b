-- Revenue lines with their unrounded z-score and their segment.
SELECT *, CASE WHEN round(z, 9) > 2 THEN 'premium' WHEN z IS NOT NULL THEN 'ordinary' END AS segment
FROM (
    SELECT *, CASE WHEN min(price) OVER own < max(price) OVER own
                   THEN (price - avg(price) OVER own) / stddev_samp(price) OVER own END AS z
    FROM revenue_in_cents
    WINDOW own AS (PARTITION BY shop_id, period)
)
