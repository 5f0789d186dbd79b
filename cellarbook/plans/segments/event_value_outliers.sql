-- Events whose value is over two deviations above the mean of their type.
SELECT event_id, event_type, value, round(z, 6) AS z_score
FROM (
    SELECT *, CASE WHEN min(value) OVER own < max(value) OVER own
                   THEN (value - avg(value) OVER own) / stddev_samp(value) OVER own END AS z
    FROM events
    WHERE isfinite(value)
    WINDOW own AS (PARTITION BY event_type)
)
WHERE round(z, 9) > 2
