-- Every control figure beside the observed one.
SELECT *, round(abs(observed - expected), 5) <= 0.01 AS passed
FROM (
    SELECT shop_id, period, unnest(['rows', 'revenue', 'premium']) AS metric,
           unnest([expected_rows, expected_revenue, expected_premium]) AS expected,
           unnest([count(product_id), coalesce(sum(cents), 0) / 100,
                   count(*) FILTER (segment = 'premium')]) AS observed
    FROM control_figures LEFT JOIN scored_products USING (shop_id, period)
    GROUP BY shop_id, period, expected_rows, expected_revenue, expected_premium
)
WHERE expected IS NOT NULL
