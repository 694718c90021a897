SELECT filter_id, region, resolution, timestamp_ms,
       first(value ORDER BY fetched_at, value) AS first_value,
       last(value ORDER BY fetched_at, value) AS latest_value,
       max(fetched_at) AS latest_fetched_at, min(value) AS min_value, max(value) AS max_value
FROM raw_points
WHERE value IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT value) > 1
