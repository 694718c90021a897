SELECT filter_id, region, resolution, date, count(*) AS points,
       (epoch_ms(timezone('Europe/Berlin', (date + 1)::TIMESTAMP))
           - epoch_ms(timezone('Europe/Berlin', date::TIMESTAMP)))
           // if(resolution = 'hour', 3600000, 900000) AS expected_points,
       points = expected_points AS complete,
       if(category = 'price', avg(value), sum(value)) AS day_value
FROM $current_points AS point
LEFT JOIN series_catalog USING (filter_id)
WHERE resolution IN ('hour', 'quarterhour')
GROUP BY filter_id, region, resolution, date, category
