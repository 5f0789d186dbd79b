-- The earliest complete ERP row of each product.
SELECT DISTINCT ON (shop_id, period, product_id)
       shop_id, period, product_id, src_row, onsale_web, price, stock_quantity, stock_status
FROM complete_erp_rows
ORDER BY src_row
