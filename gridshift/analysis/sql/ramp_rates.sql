WITH ramps AS (
    SELECT filter_id, region, resolution, later.phaseout_period, later.value - earlier.value AS ramp
    FROM $current_points AS later
    JOIN (
        SELECT * REPLACE (timestamp_ms + if(resolution = 'hour', 3600000, 900000) AS timestamp_ms)
        FROM $current_points
    ) AS earlier USING (filter_id, region, resolution, timestamp_ms)
    WHERE resolution <> 'day'
)
SELECT filter_id, region, resolution, phaseout_period, count(*) AS ramps,
       avg(abs(ramp)) AS mean_abs_ramp, min(ramp) AS min_ramp, max(ramp) AS max_ramp
FROM ramps
GROUP BY ALL
