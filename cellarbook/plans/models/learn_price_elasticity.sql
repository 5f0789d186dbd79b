-- Per shop, the least-squares line of log(1 + units) on log(price).
SELECT shop_id, count(*) AS n_rows,
       CASE WHEN min(price) < max(price) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(price) < max(price) THEN regr_intercept(y, x) END AS intercept
FROM (
    SELECT shop_id, price, ln(price) AS x, ln(1 + total_sales) AS y
    FROM merge_sources
    WHERE price > 0 AND total_sales >= 0
)
GROUP BY shop_id
