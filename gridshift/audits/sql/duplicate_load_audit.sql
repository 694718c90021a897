WITH copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY filter_id, region, resolution, timestamp_ms, value, ingestion_date, fetched_at
    ) > 1 AS is_repeat
    FROM raw_points
), classed AS (
    SELECT ingestion_date, filter_id,
           CASE
               WHEN is_repeat THEN 'repeat'
               WHEN value IS NULL THEN 'null'
               WHEN row_number() OVER history = 1 THEN 'new'
               WHEN lag(value) OVER history = value THEN 'confirmed'
               ELSE 'revised'
           END AS kind
    FROM copies
    WINDOW history AS (
        PARTITION BY filter_id, region, resolution, timestamp_ms, is_repeat OR value IS NULL
        ORDER BY fetched_at, value, ingestion_date
    )
)
SELECT ingestion_date, filter_id, count(*) AS raw_rows,
       count(*) FILTER (kind = 'repeat') AS repeat_rows,
       count(*) FILTER (kind = 'null') AS null_rows,
       count(*) FILTER (kind = 'new') AS new_rows,
       count(*) FILTER (kind = 'confirmed') AS confirmed_rows,
       count(*) FILTER (kind = 'revised') AS revised_rows
FROM classed
GROUP BY ALL
