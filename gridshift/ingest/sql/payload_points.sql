-- The usable items of well-formed bucket responses.
WITH items AS (
    SELECT run_id, filter_id, region, resolution, bucket_ms, fetched_at,
           unnest(from_json(document, '{"series": [["DOUBLE"]]}').series) AS item
    FROM (SELECT *, if(json_valid(payload), payload, NULL) AS document FROM bucket_responses)
    WHERE http_status = 200
)
SELECT * EXCLUDE (item), item[1]::BIGINT AS timestamp_ms, item[2] AS value
FROM items
WHERE len(item) >= 2 AND item[1] IS NOT NULL
