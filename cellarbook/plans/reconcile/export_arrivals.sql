-- One row per raw row of any export, with whether it missed its deadline.
SELECT *, landed_at > period + INTERVAL '1 month 14 days 9 hours' AS is_late
FROM (
    SELECT 'erp' AS export_kind, shop_id, period, landed_at FROM erp_export
    UNION ALL SELECT 'bridge', shop_id, period, landed_at FROM bridge_export
    UNION ALL SELECT 'web', shop_id, period, landed_at FROM web_export
)
