-- Rows and revenue of the raw join beside those of the clean one.
SELECT shop_id, period, count(*) AS raw_rows, n_products AS clean_rows,
       coalesce(sum(round(if(isnan(price), NULL, price) * total_sales * 100)::HUGEINT), 0) / 100
           AS raw_revenue,
       clean.total_revenue AS clean_revenue, round(raw_revenue - clean_revenue, 2) AS inflation
FROM (SELECT *, id_web AS sku FROM bridge_export)
JOIN erp_export USING (shop_id, period, product_id)
JOIN web_export USING (shop_id, period, sku)
JOIN total_revenue clean USING (shop_id, period)
GROUP BY shop_id, period, n_products, clean.total_revenue
