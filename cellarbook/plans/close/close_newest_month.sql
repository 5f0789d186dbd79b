-- The delivered snapshots, with whether each is of the newest month.
SELECT * EXCLUDE (n_report_rows), period = (SELECT max(period) FROM all_snapshots) AS is_new
FROM delivered_summary
