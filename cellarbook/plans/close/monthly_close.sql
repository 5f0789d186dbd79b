-- The segmented products of the snapshots that pass every check.
SELECT segment_products.*
FROM segment_products JOIN stopping_stages USING (shop_id, period)
WHERE failed_stage IS NULL
