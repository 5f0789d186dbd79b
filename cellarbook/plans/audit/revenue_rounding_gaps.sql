-- Lines on which rounding halves away from zero and to even differ.
SELECT shop_id, period, product_id, price, total_sales, cents / 100 AS half_away,
       round_even(price * total_sales * 100, 0) / 100 AS half_even
FROM revenue_in_cents
WHERE half_away <> half_even
