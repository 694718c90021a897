WITH checked AS (
    SELECT file_id, EXISTS (
        SELECT 1
        FROM raw_points AS raw
        WHERE raw.filter_id = line.filter_id AND raw.region = line.region
          AND raw.resolution = line.resolution AND raw.timestamp_ms = line.timestamp_ms
          AND raw.ingestion_date = line.ingestion_date AND raw.fetched_at = line.fetched_at
          AND raw.value IS NOT DISTINCT FROM line.value
    ) AS loaded
    FROM $parsed_lines AS line
    WHERE reason IS NULL
)
SELECT file_id, count(loaded) AS valid_lines, count(*) FILTER (loaded) AS loaded_lines,
       CASE
           WHEN valid_lines = 0 THEN 'empty'
           WHEN loaded_lines = valid_lines THEN 'loaded'
           WHEN loaded_lines = 0 THEN 'pending'
           ELSE 'partial'
       END AS status,
       landed_at <= TIMESTAMPTZ '2026-01-06 00:00:00+00' AS expired
FROM landing_files
LEFT JOIN checked USING (file_id)
GROUP BY file_id, landed_at
