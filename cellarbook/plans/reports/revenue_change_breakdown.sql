-- The change of revenue on the calendar month before, split by its cause.
WITH later AS (
    SELECT shop_id, period, product_id, price, total_sales, cents FROM revenue_in_cents
), earlier AS (
    SELECT * REPLACE ((period + INTERVAL 1 MONTH)::DATE AS period) FROM later
), pairs AS (
    SELECT shop_id, period, earlier.price IS NULL AS is_new, later.price IS NULL AS is_lost,
           earlier.cents + later.cents IS NOT NULL AS is_known,
           coalesce(later.cents, 0) - coalesce(earlier.cents, 0) AS change,
           round(earlier.price * later.total_sales * 100)::HUGEINT - earlier.cents AS by_volume
    FROM earlier FULL JOIN later USING (shop_id, period, product_id)
)
SELECT shop_id, period, sum(change) / 100 AS revenue_change,
       coalesce(sum(change - by_volume), 0) / 100 AS price_effect,
       coalesce(sum(by_volume), 0) / 100 AS volume_effect,
       coalesce(sum(change) FILTER (NOT (is_new OR is_lost OR is_known)), 0) / 100
           AS unknown_sales_effect,
       coalesce(sum(change) FILTER (is_new), 0) / 100 AS new_products_effect,
       coalesce(sum(change) FILTER (is_lost), 0) / 100 AS lost_products_effect
FROM pairs
GROUP BY shop_id, period
HAVING NOT (bool_and(is_new) OR bool_and(is_lost))
