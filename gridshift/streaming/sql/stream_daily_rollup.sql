SELECT filter_id, region, resolution, date, count(*) AS points, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value,
       count(*) FILTER (value < 0) AS negative_points
FROM $current_points
GROUP BY ALL
