-- The figures of snapshots with late rows, as of the deadline and as of now.
WITH late AS (
    SELECT shop_id, period, count(*) AS n_late_rows, min(landed_at) AS first_late
    FROM export_arrivals WHERE is_late GROUP BY shop_id, period
), erp AS (
    SELECT DISTINCT ON (shop_id, period, product_id) shop_id, period, product_id, price
    FROM complete_erp_rows JOIN late USING (shop_id, period)
    WHERE landed_at < first_late ORDER BY src_row
), bridge AS (
    SELECT DISTINCT ON (shop_id, period, product_id) shop_id, period, product_id, id_web AS sku
    FROM bridge_export JOIN late USING (shop_id, period)
    WHERE landed_at < first_late ORDER BY src_row
), web AS (
    SELECT DISTINCT ON (shop_id, period, sku) shop_id, period, sku, total_sales
    FROM web_product_rows JOIN late USING (shop_id, period)
    WHERE landed_at < first_late ORDER BY src_row
)
SELECT shop_id, period, n_late_rows, count(product_id) AS deadline_rows,
       coalesce(sum(round(price * total_sales * 100)::HUGEINT), 0) / 100 AS deadline_revenue,
       n_products AS final_rows, now.total_revenue AS final_revenue,
       deadline_rows <> final_rows OR deadline_revenue <> final_revenue AS restated
FROM late
JOIN total_revenue now USING (shop_id, period)
LEFT JOIN (
    SELECT *
    FROM bridge JOIN erp USING (shop_id, period, product_id) JOIN web USING (shop_id, period, sku)
) USING (shop_id, period)
GROUP BY shop_id, period, n_late_rows, n_products, now.total_revenue
