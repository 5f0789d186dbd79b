-- Products added, removed or changed since the shop's previous merged snapshot.
WITH steps AS (
    SELECT shop_id, period, lag(period) OVER (PARTITION BY shop_id ORDER BY period) AS prev_period
    FROM (SELECT DISTINCT shop_id, period FROM merge_sources)
    QUALIFY prev_period IS NOT NULL
), earlier AS (
    SELECT steps.*, product_id, sku AS old_sku, price AS old_price
    FROM steps JOIN merge_sources m ON m.shop_id = steps.shop_id AND m.period = prev_period
), later AS (
    SELECT steps.*, product_id, sku AS new_sku, price AS new_price
    FROM steps JOIN merge_sources USING (shop_id, period)
)
SELECT shop_id, period, product_id, prev_period,
       CASE WHEN old_sku IS NULL THEN 'added'
            WHEN new_sku IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       old_sku, new_sku, old_price, new_price
FROM earlier FULL JOIN later USING (shop_id, period, prev_period, product_id)
WHERE old_sku IS DISTINCT FROM new_sku OR old_price IS DISTINCT FROM new_price
