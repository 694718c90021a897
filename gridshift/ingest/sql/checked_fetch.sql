WITH asked AS (
    SELECT run_id, coalesce(run.filter_id, known.filter_id) AS filter_id
    FROM fetch_runs AS run
    LEFT JOIN series_catalog AS known ON run.filter_id IS NULL
), missing AS (
    SELECT run_id, filter_id
    FROM bucket_responses
    SEMI JOIN $bucket_plan AS planned USING (run_id, filter_id, bucket_ms)
    GROUP BY run_id, filter_id, bucket_ms
    HAVING bool_or(http_status = 404)
       AND count(*) FILTER (http_status = 200 AND json_valid(payload)) = 0
), events AS (
    SELECT run_id, filter_id, 'record' AS kind FROM $fetch_to_landing
    UNION ALL SELECT run_id, filter_id, 'open' FROM $fetch_retry_list
    UNION ALL SELECT run_id, filter_id, 'missing' FROM missing
    UNION ALL SELECT run_id, filter_id, 'index' FROM index_responses
              WHERE http_status = 200 AND json_valid(payload)
), counts AS (
    SELECT run_id, filter_id,
           count(*) FILTER (kind = 'record') AS records,
           count(*) FILTER (kind = 'open') AS open_requests,
           count(*) FILTER (kind = 'missing') AS missing_buckets,
           count(*) FILTER (kind = 'index') AS good_indexes
    FROM asked
    LEFT JOIN events USING (run_id, filter_id)
    WHERE filter_id IS NOT NULL
    GROUP BY ALL
)
SELECT run_id, filter_id,
       CASE WHEN open_requests > 0 THEN 'failed' WHEN good_indexes = 0 THEN 'not_found'
            WHEN records = 0 THEN 'empty' WHEN missing_buckets > 0 THEN 'incomplete' ELSE 'ok'
       END AS status,
       records, open_requests, missing_buckets,
       bool_or(open_requests > 0) OVER (PARTITION BY run_id) AS run_failed,
       if(run_failed, 0, records) AS loaded_rows
FROM counts
