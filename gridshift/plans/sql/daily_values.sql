-- The latest non-null 'day' value of each id, region and market date.
SELECT filter_id, region, date, value,
       if(date < DATE '2023-04-15', 'before', 'after') AS phaseout_period
FROM $dated_points
WHERE value IS NOT NULL AND resolution = 'day'
QUALIFY row_number() OVER (
    PARTITION BY filter_id, region, date ORDER BY fetched_at DESC, value DESC
) = 1
