-- Revenue lines with their published z-score and their segment. Adding 0 turns -0.0 into 0.0.
SELECT shop_id, period, product_id, sku, product_name, price, total_sales,
       cents / 100 AS revenue, round(z, 6) + 0 AS z_score, segment
FROM scored_products
