-- Prices that are not positive, or five times above or below the product's median price.
SELECT shop_id, period, product_id, price, usual_price,
       CASE WHEN price <= 0 THEN 'not_positive'
            WHEN price >= usual_price * 5 THEN 'too_high'
            WHEN price * 5 <= usual_price THEN 'too_low' END AS finding
FROM clean_erp
LEFT JOIN (
    SELECT shop_id, product_id, median(price) AS usual_price
    FROM clean_erp WHERE price > 0 GROUP BY shop_id, product_id HAVING count(*) >= 3
) USING (shop_id, product_id)
WHERE finding IS NOT NULL
