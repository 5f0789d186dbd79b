-- Whether each snapshot's join kept every web product exactly once.
SELECT *, merged_rows = web_rows AND surplus_skus = 0 AND missing_values = 0
          AND coalesce(expected_rows = merged_rows, true) AS passed
FROM (
    SELECT shop_id, period, coalesce(any_value(n_web), 0) AS web_rows,
           count(product_id) AS merged_rows,
           count(product_id) - count(DISTINCT sku) AS surplus_skus,
           3 * count(product_id) - count(sku) - count(price) - count(total_sales) AS missing_values,
           any_value(expected_rows) AS expected_rows
    FROM all_snapshots
    LEFT JOIN merge_sources USING (shop_id, period)
    LEFT JOIN control_figures USING (shop_id, period)
    LEFT JOIN (
        SELECT shop_id, period, count(*) AS n_web FROM clean_web GROUP BY shop_id, period
    ) USING (shop_id, period)
    GROUP BY shop_id, period
)
