-- ERP products with the web product that their mapping leads to.
SELECT shop_id, period, product_id, sku, post_title AS product_name,
       price, stock_quantity, stock_status, total_sales
FROM (SELECT *, id_web AS sku FROM clean_bridge)
JOIN clean_erp USING (shop_id, period, product_id)
JOIN clean_web USING (shop_id, period, sku)
