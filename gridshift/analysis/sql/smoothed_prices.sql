WITH RECURSIVE prices AS MATERIALIZED (
    SELECT filter_id, region, resolution, timestamp_ms, value AS price,
           row_number() OVER (PARTITION BY filter_id, region, resolution ORDER BY timestamp_ms) AS n
    FROM $current_points
    WHERE filter_id IN (254, 4169)
), steps AS (
    SELECT *, price AS smoothed FROM prices WHERE n = 1
    UNION ALL
    SELECT later.*, smoothed + 2 / 31 * (later.price - smoothed)
    FROM steps
    JOIN prices AS later
      ON later.filter_id = steps.filter_id AND later.region = steps.region
     AND later.resolution = steps.resolution AND later.n = steps.n + 1
)
SELECT * EXCLUDE (n)
FROM steps
