-- Products whose segment differs from that of the calendar month before.
SELECT later.shop_id, later.period, later.product_id,
       earlier.segment AS old_segment, later.segment AS new_segment,
       earlier.price AS old_price, later.price AS new_price,
       if(earlier.price = later.price, 'threshold_moved', 'repriced') AS cause
FROM scored_products later
JOIN scored_products earlier
  ON earlier.shop_id = later.shop_id AND earlier.product_id = later.product_id
 AND earlier.period + INTERVAL 1 MONTH = later.period
WHERE earlier.segment <> later.segment
