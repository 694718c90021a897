-- The latest non-null value of each series and timestamp.
SELECT filter_id, region, resolution, timestamp_ms, date, value,
       if(date < DATE '2023-04-15', 'before', 'after') AS phaseout_period
FROM $dated_points
WHERE value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY filter_id, region, resolution, timestamp_ms ORDER BY fetched_at DESC, value DESC
) = 1
