SELECT filter_id, region, resolution, timestamp_ms,
       first(value ORDER BY fetched_at DESC, value DESC) FILTER (value IS NOT NULL) AS value,
       max(fetched_at) FILTER (value IS NOT NULL) AS fetched_at,
       count(*) AS sightings
FROM $payload_points
GROUP BY filter_id, region, resolution, timestamp_ms
