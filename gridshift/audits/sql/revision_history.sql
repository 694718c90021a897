WITH fetched AS (
    SELECT filter_id, region, resolution, timestamp_ms, fetched_at, max(value) AS value
    FROM raw_points
    WHERE value IS NOT NULL
    GROUP BY ALL
), flagged AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER (
        PARTITION BY filter_id, region, resolution, timestamp_ms ORDER BY fetched_at
    ) AS changed
    FROM fetched
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (
        PARTITION BY filter_id, region, resolution, timestamp_ms ORDER BY fetched_at
    )::INTEGER AS version
    FROM flagged
), versions AS (
    SELECT filter_id, region, resolution, timestamp_ms, version, value,
           min(fetched_at) AS valid_from, count(*) AS fetches
    FROM numbered
    GROUP BY ALL
)
SELECT * EXCLUDE (fetches),
       lead(valid_from) OVER (
           PARTITION BY filter_id, region, resolution, timestamp_ms ORDER BY version
       ) AS valid_to,
       valid_to IS NULL AS is_current, fetches
FROM versions
