WITH problems AS (
    SELECT *, unnest([
        if(filter_id NOT IN (SELECT filter_id FROM series_catalog), 'uncatalogued_id', NULL),
        if(region <> upper(region), 'region_not_upper_case', NULL),
        if(CASE resolution
               WHEN 'quarterhour' THEN timestamp_ms % 900000 <> 0
               WHEN 'hour' THEN timestamp_ms % 3600000 <> 0
               ELSE timestamp_ms <> epoch_ms(timezone('Europe/Berlin', date::TIMESTAMP))
           END, 'off_grid_timestamp', NULL)
    ]) AS problem
    FROM $dated_points
)
SELECT filter_id, region, resolution, problem, count(*) AS raw_rows,
       min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms
FROM problems
WHERE problem IS NOT NULL
GROUP BY ALL
