-- Each snapshot's total beside the month before and the year so far.
WITH months AS (
    SELECT shop_id, period, coalesce(sum(cents), 0) AS cents
    FROM revenue_in_cents GROUP BY shop_id, period
)
SELECT later.shop_id, later.period, later.cents / 100 AS total_revenue,
       earlier.cents / 100 AS prev_revenue, (later.cents - earlier.cents) / 100 AS revenue_change,
       revenue_change / nullif(prev_revenue, 0) AS change_ratio,
       sum(later.cents) OVER (
           PARTITION BY later.shop_id, year(later.period) ORDER BY later.period
       ) / 100 AS year_to_date
FROM months later
LEFT JOIN months earlier
  ON earlier.shop_id = later.shop_id AND earlier.period + INTERVAL 1 MONTH = later.period
