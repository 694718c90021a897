SELECT region, timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
       count(*) AS loaded_rows, count(*) - count(value) AS null_rows,
       min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms
FROM raw_points
GROUP BY ALL
