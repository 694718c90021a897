WITH afterwards AS (
    SELECT ingestion_date, filter_id, value, false AS added FROM raw_points
    UNION ALL
    SELECT ingestion_date, filter_id, value, true
    FROM $accepted_lines
    WHERE ends_with(file_path, '/resolution=day/dt=2026-12-30/2026-12-30_2026-12-30.jsonl')
)
SELECT ingestion_date, filter_id, count(*) AS row_count, count(*) FILTER (added) AS added_rows,
       count(*) - count(value) AS null_values
FROM afterwards
GROUP BY ALL
