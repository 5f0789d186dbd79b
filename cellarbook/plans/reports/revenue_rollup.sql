-- Revenue by month, segment and shop, with subtotals.
SELECT CASE grouping(period, segment, shop_id)
           WHEN 0 THEN 'period_segment_shop' WHEN 1 THEN 'period_segment'
           WHEN 3 THEN 'period' ELSE 'total' END AS grain,
       period, segment, shop_id, count(*) AS n_rows,
       coalesce(sum(total_sales), 0)::BIGINT AS n_units,
       coalesce(sum(cents), 0) / 100 AS total_revenue
FROM (SELECT * REPLACE (coalesce(segment, 'none') AS segment) FROM scored_products)
GROUP BY ROLLUP (period, segment, shop_id)
HAVING count(*) > 0
