SELECT *
FROM raw_points
QUALIFY row_number() OVER (
    PARTITION BY filter_id, region, resolution, timestamp_ms
    ORDER BY value IS NULL, fetched_at DESC, value DESC, ingestion_date DESC
) = 1
