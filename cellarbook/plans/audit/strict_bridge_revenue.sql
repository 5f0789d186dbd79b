-- Rows and revenue under the usual mapping and under the one-to-one mapping.
SELECT shop_id, period, n_products AS lenient_rows, count(cents_or_zero) AS strict_rows,
       lenient.total_revenue AS lenient_revenue,
       coalesce(sum(cents_or_zero), 0) / 100 AS strict_revenue
FROM total_revenue lenient
LEFT JOIN (
    SELECT shop_id, period, coalesce(round(price * total_sales * 100), 0)::HUGEINT AS cents_or_zero
    FROM (SELECT *, id_web AS sku FROM bridge_one_to_one)
    JOIN clean_erp USING (shop_id, period, product_id)
    JOIN clean_web USING (shop_id, period, sku)
) USING (shop_id, period)
GROUP BY shop_id, period, n_products, lenient.total_revenue
