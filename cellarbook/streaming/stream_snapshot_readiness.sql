-- Whether each snapshot's three exports landed, and in time.
SELECT shop_id, period,
       coalesce(max(n_rows) FILTER (export_kind = 'erp'), 0) AS erp_rows,
       coalesce(max(n_rows) FILTER (export_kind = 'bridge'), 0) AS bridge_rows,
       coalesce(max(n_rows) FILTER (export_kind = 'web'), 0) AS web_rows,
       CASE WHEN count(*) = 3 THEN max(first_at) END AS ready_at, max(last_at) AS last_landed_at,
       CASE WHEN count(*) < 3 THEN 'incomplete'
            WHEN bool_or(any_late) THEN 'late' ELSE 'on_time' END AS status
FROM (
    SELECT shop_id, period, export_kind, count(*) AS n_rows,
           min(landed_at) AS first_at, max(landed_at) AS last_at, bool_or(is_late) AS any_late
    FROM export_arrivals GROUP BY shop_id, period, export_kind
)
GROUP BY shop_id, period
