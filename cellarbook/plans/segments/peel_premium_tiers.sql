-- The pass of the repeated premium rule that removes each product, 0 if none does.
WITH RECURSIVE passes AS (
    SELECT shop_id, period, product_id, price, 0 AS pass, false AS removed, true AS goes_on
    FROM merge_sources
    UNION ALL
    SELECT *, bool_or(removed) OVER (PARTITION BY shop_id, period)
    FROM (
        SELECT shop_id, period, product_id, price, pass + 1,
               min(price) OVER own < max(price) OVER own
               AND round((price - avg(price) OVER own) / stddev_samp(price) OVER own, 9) > 2
               AS removed
        FROM passes
        WHERE goes_on AND NOT passes.removed
        WINDOW own AS (PARTITION BY shop_id, period)
    )
)
SELECT shop_id, period, product_id, price, coalesce(max(pass) FILTER (removed), 0) AS tier
FROM passes
GROUP BY shop_id, period, product_id, price
