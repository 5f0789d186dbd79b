-- ERP rows that have all five business columns.
SELECT *
FROM erp_export
WHERE product_id IS NOT NULL AND onsale_web IS NOT NULL AND NOT isnan(price)
  AND stock_quantity IS NOT NULL AND stock_status IS NOT NULL
