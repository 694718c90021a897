WITH stepped AS (
    SELECT *, map {'day': 86400000, 'hour': 3600000, 'quarterhour': 900000}[resolution] AS step
    FROM $dated_points
    WHERE value IS NOT NULL
), slots AS (
    SELECT DISTINCT filter_id, region, resolution, step,
           if(resolution = 'day', epoch_ms(timezone('Europe/Berlin', date::TIMESTAMP)),
              timestamp_ms // step * step) AS start_ms,
           if(resolution = 'day', epoch_ms(timezone('Europe/Berlin', (date + 1)::TIMESTAMP)),
              start_ms + step) AS end_ms
    FROM stepped
)
SELECT filter_id, region, resolution, end_ms AS gap_start_ms,
       lead(start_ms) OVER (PARTITION BY filter_id, region, resolution ORDER BY start_ms)
           AS gap_end_ms,
       round((gap_end_ms - gap_start_ms) / step)::BIGINT AS missing_slots
FROM slots
QUALIFY gap_end_ms > gap_start_ms
