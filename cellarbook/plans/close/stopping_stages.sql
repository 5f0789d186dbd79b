-- The first stage whose checks each snapshot fails, null if it passes them all.
SELECT shop_id, period,
       CASE WHEN least(erp_raw, bridge_raw, web_raw) = 0 THEN 'inputs'
            WHEN lacks_sales THEN 'clean_web'
            WHEN NOT check_join.passed THEN 'join'
            WHEN NOT check_revenue.passed THEN 'revenue'
            WHEN n_premium + n_ordinary = 0 OR n_premium <> expected_premium THEN 'segments'
       END AS failed_stage
FROM stage_counts
JOIN check_join USING (shop_id, period)
JOIN check_revenue USING (shop_id, period)
LEFT JOIN control_figures USING (shop_id, period)
LEFT JOIN (
    SELECT DISTINCT shop_id, period, true AS lacks_sales FROM clean_web WHERE total_sales IS NULL
) USING (shop_id, period)
