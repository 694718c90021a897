SELECT *,
       (max(last_value_ms) OVER (PARTITION BY region, resolution) - last_value_ms) / 3600000
           AS hours_behind,
       coalesce(hours_behind > 48, true) AS stale
FROM (
    SELECT filter_id, region, resolution,
           max(timestamp_ms) FILTER (value IS NOT NULL) AS last_value_ms,
           max(fetched_at) AS last_fetched_at
    FROM raw_points
    GROUP BY ALL
)
