-- Every non-blank landed line with its fields and, if it is invalid, the reason.
WITH lines AS (
    SELECT file_id, file_path, unnest(parts) AS line,
           generate_subscripts(parts, 1)::INTEGER AS line_no
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS parts FROM landing_files)
), documents AS (
    SELECT *, if(json_valid(line), line, 'null')::JSON AS doc
    FROM lines
    WHERE regexp_matches(line, '\S')
), fields AS (
    SELECT *,
           if(json_type(doc, 'filter_id') LIKE '%BIGINT',
              try_cast(doc ->> 'filter_id' AS BIGINT), NULL) AS filter_id,
           if(json_type(doc, 'region') = 'VARCHAR', doc ->> 'region', NULL) AS region,
           if(json_type(doc, 'resolution') = 'VARCHAR', doc ->> 'resolution', NULL) AS resolution,
           if(json_type(doc, 'timestamp_ms') LIKE '%BIGINT',
              try_cast(doc ->> 'timestamp_ms' AS BIGINT), NULL) AS timestamp_ms,
           if(json_type(doc, 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(doc ->> 'value' AS DOUBLE), NULL) AS value,
           if(regexp_full_match(doc ->> 'ingestion_date', '\d{4}-\d\d-\d\d'),
              try_cast(doc ->> 'ingestion_date' AS DATE), NULL) AS ingestion_date,
           if(regexp_full_match(doc ->> 'fetched_at', '[\d-]{10}[T ][\d:.]+(Z|[+-][\d:]+)'),
              try_cast(doc ->> 'fetched_at' AS TIMESTAMPTZ), NULL) AS fetched_at
    FROM documents
)
SELECT * EXCLUDE (doc),
       CASE
           WHEN json_type(doc) <> 'OBJECT' THEN 'malformed'
           WHEN list_count(json_extract_string(doc, [
               'filter_id', 'region', 'resolution', 'timestamp_ms', 'ingestion_date', 'fetched_at'
           ])) < 6 THEN 'missing_field'
           WHEN filter_id IS NULL OR region IS NULL OR resolution IS NULL OR timestamp_ms IS NULL
             OR ingestion_date IS NULL OR fetched_at IS NULL
             OR value IS NULL AND (doc ->> 'value') IS NOT NULL THEN 'bad_type'
       END AS reason
FROM fields
