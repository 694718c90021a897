WITH flagged AS (
    SELECT *, lag(value) OVER series < 0 AND timestamp_ms - lag(timestamp_ms) OVER series
               <= map {'day': 90000000, 'hour': 3600000, 'quarterhour': 900000}[resolution]
               AS continues
    FROM $current_points
    WHERE filter_id IN (254, 4169)
    WINDOW series AS (PARTITION BY filter_id, region, resolution ORDER BY timestamp_ms)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (
        PARTITION BY filter_id, region, resolution ORDER BY timestamp_ms
    ) AS episode
    FROM flagged
    WHERE value < 0
)
SELECT filter_id, region, resolution, min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms,
       count(*) AS points, min(value) AS min_price, avg(value) AS mean_price
FROM numbered
GROUP BY filter_id, region, resolution, episode
