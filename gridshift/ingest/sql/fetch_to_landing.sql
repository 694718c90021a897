SELECT run_id, filter_id, region, resolution, timestamp_ms, value,
       timezone('UTC', fetched_at)::DATE AS ingestion_date, fetched_at
FROM $payload_points AS point
JOIN $bucket_plan AS planned USING (run_id, filter_id, region, resolution, bucket_ms)
WHERE timestamp_ms BETWEEN range_start_ms AND range_end_ms
