-- Each shop's earning products by falling total, with running sums.
SELECT shop_id, product_id, total / 100 AS product_total, row_number() OVER ranked AS revenue_rank,
       sum(total) OVER ranked / 100 AS running_total,
       sum(total) OVER ranked / sum(total) OVER (PARTITION BY shop_id) AS running_share
FROM (
    SELECT shop_id, product_id, sum(cents) AS total
    FROM revenue_in_cents GROUP BY shop_id, product_id
)
WHERE total > 0
WINDOW ranked AS (PARTITION BY shop_id ORDER BY total DESC, product_id)
