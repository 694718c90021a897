WITH first_seen AS (
    SELECT filter_id, region, resolution, timestamp_ms, value, ingestion_date, fetched_at,
           min(run_date) AS run_date
    FROM $accepted_lines AS line
    JOIN $daily_files AS file USING (file_id)
    GROUP BY ALL
), appended AS (
    SELECT run_date
    FROM first_seen AS line
    ANTI JOIN raw_points AS raw
      ON raw.filter_id = line.filter_id AND raw.region = line.region
     AND raw.resolution = line.resolution AND raw.timestamp_ms = line.timestamp_ms
     AND raw.ingestion_date = line.ingestion_date AND raw.fetched_at = line.fetched_at
     AND raw.value IS NOT DISTINCT FROM line.value
)
SELECT run_date, count(*) AS files,
       count(*) FILTER (file_id IN (SELECT file_id FROM $landing_rejects)) AS rejected_files,
       (SELECT count(*) FROM appended WHERE appended.run_date = file.run_date) AS appended_rows
FROM $daily_files AS file
GROUP BY run_date
