-- The rows of each snapshot at every stage.
SELECT shop_id, period,
       count(*) FILTER (stage = 'erp') AS erp_raw,
       count(*) FILTER (stage = 'erp_clean') AS erp_clean,
       count(*) FILTER (stage = 'bridge') AS bridge_raw,
       count(*) FILTER (stage = 'bridge_clean') AS bridge_clean,
       count(*) FILTER (stage = 'web') AS web_raw,
       count(*) FILTER (stage = 'web_with_sku') AS web_with_sku,
       count(*) FILTER (stage = 'web_clean') AS web_clean,
       count(*) FILTER (stage = 'merged') AS merged_rows,
       count(*) FILTER (stage = 'premium') AS n_premium,
       count(*) FILTER (stage = 'ordinary') AS n_ordinary
FROM (
    SELECT shop_id, period, export_kind AS stage FROM export_arrivals
    UNION ALL SELECT shop_id, period, 'erp_clean' FROM clean_erp
    UNION ALL SELECT shop_id, period, 'bridge_clean' FROM clean_bridge
    UNION ALL SELECT shop_id, period, 'web_with_sku' FROM web_export WHERE sku IS NOT NULL
    UNION ALL SELECT shop_id, period, 'web_clean' FROM clean_web
    UNION ALL SELECT shop_id, period, 'merged' FROM merge_sources
    UNION ALL SELECT shop_id, period, segment FROM scored_products
)
GROUP BY shop_id, period
