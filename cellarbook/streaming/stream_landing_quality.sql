-- Daily counts of the web feed.
SELECT landed_at::DATE AS landing_day, count(*) AS n_rows,
       count(is_blank) AS n_blank,
       count(sku) FILTER (post_type = 'product') AS n_products,
       count(sku) FILTER (post_type = 'product' AND total_sales IS NULL) AS n_missing_sales,
       count(*) FILTER (landed_at > period + INTERVAL '1 month 14 days 9 hours') AS n_late
FROM web_export
LEFT JOIN (
    SELECT src_row, true AS is_blank
    FROM web_export WHERE COLUMNS(* EXCLUDE (src_row, shop_id, period, landed_at)) IS NULL
) USING (src_row)
GROUP BY landing_day
