-- Whether each snapshot's revenue lines and total are sound.
SELECT *, n_mismatches = 0 AND n_negative = 0
          AND coalesce(round(abs(total_revenue - expected_revenue), 5) <= 0.01, true) AS passed
FROM (
    SELECT shop_id, period,
           count(*) FILTER (abs(cents - round_even(price * total_sales * 100, 0)) > 1)
               AS n_mismatches,
           count(*) FILTER (cents < 0) AS n_negative,
           coalesce(sum(cents), 0) / 100 AS total_revenue,
           any_value(expected_revenue) AS expected_revenue
    FROM all_snapshots
    LEFT JOIN revenue_in_cents USING (shop_id, period)
    LEFT JOIN control_figures USING (shop_id, period)
    GROUP BY shop_id, period
)
