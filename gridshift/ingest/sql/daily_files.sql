-- The uploads whose path names a single run date.
SELECT *
FROM (
    SELECT *, try_cast(regexp_extract(file_path, '/dt=([^/]*)/', 1) AS DATE) AS run_date
    FROM landing_files
)
WHERE ends_with(file_path, format('/resolution=day/dt={0}/{0}_{0}.jsonl', run_date::VARCHAR))
