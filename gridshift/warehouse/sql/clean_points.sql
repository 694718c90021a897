SELECT filter_id, region, resolution, timestamp_ms,
       timezone('UTC', epoch_ms(timestamp_ms)) AS ts_utc,
       date, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
       value AS mwh, ingestion_date, fetched_at
FROM $dated_points
WHERE value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY filter_id, region, timestamp_ms
    ORDER BY fetched_at DESC, value DESC, resolution, ingestion_date DESC
) = 1
