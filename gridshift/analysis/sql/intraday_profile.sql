SELECT filter_id, region, resolution, phaseout_period, isodow(date) >= 6 AS weekend,
       hour(timezone('Europe/Berlin', timezone('UTC', epoch_ms(timestamp_ms))))::INTEGER
           AS local_hour,
       count(*) AS points, avg(value) AS mean_value
FROM $current_points
WHERE resolution IN ('hour', 'quarterhour')
GROUP BY ALL
