WITH chosen AS (
    SELECT filter_id, region, resolution, fetched_at, if(json_valid(payload), payload, NULL) AS document
    FROM bucket_responses
    SEMI JOIN $index_entries AS entry USING (filter_id, region, resolution, bucket_ms)
    SEMI JOIN series_catalog USING (filter_id)
    WHERE http_status = 200 AND json_valid(payload) AND resolution = 'day'
      AND bucket_ms + 366 * 86400000::BIGINT >= epoch_ms(TIMESTAMP '2022-01-01')
      AND bucket_ms < epoch_ms(TIMESTAMP '2026-04-20')
    QUALIFY row_number() OVER (
        PARTITION BY filter_id, region, bucket_ms ORDER BY fetched_at DESC, run_id DESC, payload DESC
    ) = 1
), items AS (
    SELECT *, unnest(from_json(document, '{"series": [["DOUBLE"]]}').series) AS item FROM chosen
)
SELECT filter_id, region, resolution, item[1]::BIGINT AS timestamp_ms, item[2] AS value,
       timezone('UTC', fetched_at)::DATE AS ingestion_date, fetched_at
FROM items
WHERE len(item) >= 2
  AND item[1] >= epoch_ms(TIMESTAMP '2022-01-01') AND item[1] < epoch_ms(TIMESTAMP '2026-04-20')
