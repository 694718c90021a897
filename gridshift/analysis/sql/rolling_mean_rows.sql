SELECT filter_id, region, resolution, timestamp_ms, value,
       count(*) OVER recent AS frame_points, avg(value) OVER recent AS rolling_mean
FROM $current_points
WINDOW recent AS (
    PARTITION BY filter_id, region, resolution ORDER BY timestamp_ms ROWS 29 PRECEDING
)
