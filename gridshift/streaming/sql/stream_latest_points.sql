SELECT filter_id, region, timestamp_ms, date, mwh, fetched_at
FROM $clean_points
