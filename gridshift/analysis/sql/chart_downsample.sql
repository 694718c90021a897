SELECT filter_id, region, resolution, timestamp_ms, week_start, value
FROM (SELECT *, date_trunc('week', date)::DATE AS week_start FROM $current_points)
WINDOW in_week AS (PARTITION BY filter_id, region, resolution, week_start)
QUALIFY 1 IN (
    row_number() OVER (in_week ORDER BY timestamp_ms),
    row_number() OVER (in_week ORDER BY timestamp_ms DESC),
    row_number() OVER (in_week ORDER BY value, timestamp_ms),
    row_number() OVER (in_week ORDER BY value DESC, timestamp_ms)
)
