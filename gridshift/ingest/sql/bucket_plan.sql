SELECT DISTINCT run_id, entry.filter_id, region, entry.resolution, bucket_ms,
       range_start_ms, range_end_ms
FROM $index_entries AS entry
JOIN $run_ranges AS run USING (run_id)
WHERE bucket_ms + if(entry.resolution = 'day', 366, 7) * 86400000::BIGINT >= range_start_ms
  AND bucket_ms <= range_end_ms
