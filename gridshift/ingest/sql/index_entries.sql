-- The buckets that well-formed index responses list.
SELECT run_id, filter_id, region, resolution,
       unnest(from_json(document, '{"timestamps": ["BIGINT"]}').timestamps) AS bucket_ms
FROM (SELECT *, if(json_valid(payload), payload, NULL) AS document FROM index_responses)
WHERE http_status = 200
