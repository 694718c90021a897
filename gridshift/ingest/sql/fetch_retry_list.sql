WITH requests AS (
    SELECT run_id, coalesce(run.filter_id, known.filter_id) AS filter_id,
           'index' AS request, NULL::BIGINT AS bucket_ms
    FROM fetch_runs AS run
    LEFT JOIN series_catalog AS known ON run.filter_id IS NULL
    UNION
    SELECT run_id, entry.filter_id, 'bucket', bucket_ms
    FROM $index_entries AS entry
    JOIN $run_ranges AS run USING (run_id)
    WHERE bucket_ms + if(run.resolution = 'day', 366, 7) * 86400000::BIGINT >= range_start_ms
      AND bucket_ms <= range_end_ms
), responses AS (
    SELECT run_id, filter_id, NULL::BIGINT AS bucket_ms, http_status, payload FROM index_responses
    UNION ALL
    SELECT run_id, filter_id, bucket_ms, http_status, payload FROM bucket_responses
)
SELECT asked.*, count(http_status) AS attempts
FROM requests AS asked
LEFT JOIN responses AS answer
       ON answer.run_id = asked.run_id AND answer.filter_id = asked.filter_id
      AND answer.bucket_ms IS NOT DISTINCT FROM asked.bucket_ms
WHERE asked.filter_id IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (http_status = 404 OR http_status = 200 AND json_valid(payload)) = 0
