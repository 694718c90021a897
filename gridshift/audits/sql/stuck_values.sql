WITH marked AS (
    SELECT *,
           value = lag(value) OVER series
           AND timestamp_ms - lag(timestamp_ms) OVER series <= CASE resolution
               WHEN 'quarterhour' THEN 900000 WHEN 'hour' THEN 3600000 ELSE 90000000
           END AS continues
    FROM $current_points
    WINDOW series AS (PARTITION BY filter_id, region, resolution ORDER BY timestamp_ms)
), runs AS (
    SELECT *, max(timestamp_ms) FILTER (continues IS NOT TRUE) OVER (
        PARTITION BY filter_id, region, resolution ORDER BY timestamp_ms
    ) AS first_ms
    FROM marked
)
SELECT filter_id, region, resolution, first_ms, max(timestamp_ms) AS last_ms,
       count(*) AS points, value
FROM runs
WHERE value <> 0
GROUP BY ALL
HAVING count(*) >= 4
