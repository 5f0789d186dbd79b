-- Whether each snapshot's lists are right, complete and of the expected size.
SELECT *, wrong_premium + wrong_ordinary = 0 AND n_premium + n_ordinary = n_rows
          AND coalesce(expected_premium = n_premium, true) AS passed
FROM (
    SELECT shop_id, period, count(*) AS n_rows,
           count(*) FILTER (segment = 'premium') AS n_premium,
           count(*) FILTER (segment = 'ordinary') AS n_ordinary,
           count(*) FILTER (on_both_lists AND segment = 'ordinary') AS wrong_premium,
           count(*) FILTER (on_both_lists AND segment = 'premium') AS wrong_ordinary,
           any_value(expected_premium) AS expected_premium
    FROM (
        SELECT *, min(segment) OVER same_price <> max(segment) OVER same_price AS on_both_lists
        FROM scored_products
        WINDOW same_price AS (PARTITION BY shop_id, period, round_even(price * 10000, 0))
    )
    LEFT JOIN control_figures USING (shop_id, period)
    GROUP BY shop_id, period
)
