SELECT filter_id, region, resolution, timestamp_ms, value, ingestion_date, fetched_at
FROM $accepted_lines
