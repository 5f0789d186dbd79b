-- For unmatched ERP products, the SKU they last merged with, if it is unmatched now.
SELECT shop_id, period, product_id, sku, from_period, price, total_sales
FROM (
    SELECT broken.*, earlier.sku, earlier.period AS from_period
    FROM erp_products_not_online broken
    ASOF JOIN merge_sources earlier
      ON broken.shop_id = earlier.shop_id AND broken.product_id = earlier.product_id
     AND broken.period > earlier.period
)
JOIN unmatched_web_products USING (shop_id, period, sku)
