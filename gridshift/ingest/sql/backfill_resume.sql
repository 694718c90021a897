SELECT run_id, count(DISTINCT point.filter_id) AS series, count(timestamp_ms) AS points,
       count(timestamp_ms) - count(value) AS null_points,
       min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms
FROM fetch_runs
LEFT JOIN $fetch_to_landing AS point USING (run_id)
WHERE run_kind = 'backfill'
GROUP BY run_id
