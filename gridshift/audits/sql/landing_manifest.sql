WITH files AS (
    SELECT file_id,
           try_cast(regexp_extract(file_path, '\bfilter=(\d+)/', 1) AS BIGINT) AS path_filter_id,
           nullif(regexp_extract(file_path, '\bregion=([^/]*)/', 1), '') AS path_region,
           nullif(regexp_extract(file_path, '\bresolution=([^/]*)/', 1), '') AS path_resolution,
           try_cast(regexp_extract(file_path, '\bdt=([\d-]{10})/', 1) AS DATE) AS path_date
    FROM landing_files
)
SELECT files.*, count(line) AS lines, count(line) FILTER (reason IS NULL) AS valid_lines,
       count(line) FILTER (reason IS NULL AND (
           filter_id IS DISTINCT FROM path_filter_id OR region IS DISTINCT FROM path_region
           OR resolution IS DISTINCT FROM path_resolution
       )) AS mismatched_lines,
       min(timestamp_ms) FILTER (reason IS NULL) AS first_ms,
       max(timestamp_ms) FILTER (reason IS NULL) AS last_ms
FROM files
LEFT JOIN $parsed_lines AS parsed USING (file_id)
GROUP BY ALL
