WITH files AS (
    SELECT split_part(split_part(file_path, '/', 2), '=', 2) AS id,
           split_part(split_part(file_path, '/', 3), '=', 2) AS region,
           run_date, regexp_matches(content, '\S') AS has_lines
    FROM $daily_files
    WHERE regexp_matches(file_path, '^raw/filter=[^/]+/region=[^/]+/resolution=day/')
), expected AS (
    SELECT DISTINCT region, id, filter_id FROM files JOIN series_catalog ON id = filter_id::VARCHAR
)
SELECT region, run_date, filter_id, if(count(has_lines) > 0, 'empty', 'absent') AS reason
FROM expected
JOIN (SELECT DISTINCT region, run_date FROM files) AS dates USING (region)
LEFT JOIN files USING (region, run_date, id)
GROUP BY region, run_date, filter_id
HAVING count(*) FILTER (has_lines) = 0
