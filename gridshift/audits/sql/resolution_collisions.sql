SELECT filter_id, region, timestamp_ms,
       string_agg(DISTINCT resolution, ',' ORDER BY resolution) AS resolutions,
       first(resolution ORDER BY fetched_at DESC, value DESC, resolution) AS kept_resolution,
       first(value ORDER BY fetched_at DESC, value DESC) AS kept_value,
       first(value ORDER BY fetched_at DESC, value DESC) FILTER (resolution = 'day') AS day_value,
       day_value IS NOT NULL AND kept_resolution <> 'day' AS day_value_lost
FROM raw_points
WHERE value IS NOT NULL
GROUP BY filter_id, region, timestamp_ms
HAVING count(DISTINCT resolution) > 1
