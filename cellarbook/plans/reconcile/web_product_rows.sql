-- Web rows that are products and have a SKU.
SELECT * FROM web_export WHERE post_type = 'product' AND sku IS NOT NULL
