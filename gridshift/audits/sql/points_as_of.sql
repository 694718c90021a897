SELECT filter_id, region, timestamp_ms,
       last(value ORDER BY fetched_at, value)
           FILTER (fetched_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00') AS value_then,
       last(value ORDER BY fetched_at, value) AS value_now,
       CASE WHEN value_then = value_now THEN 'same'
            WHEN value_then <> value_now THEN 'revised'
            ELSE 'added' END AS change
FROM raw_points
WHERE value IS NOT NULL
GROUP BY filter_id, region, timestamp_ms
