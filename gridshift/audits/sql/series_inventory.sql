SELECT filter_id, region, resolution, filter_name_en AS series_name, category,
       count(*) AS raw_rows, count(*) - count(value) AS null_rows,
       count(DISTINCT timestamp_ms) AS points,
       count(DISTINCT timestamp_ms) FILTER (value IS NOT NULL) AS valued_points,
       min(date) FILTER (value IS NOT NULL) AS first_date,
       max(date) FILTER (value IS NOT NULL) AS last_date,
       max(fetched_at) AS last_fetched_at
FROM $dated_points AS point
LEFT JOIN series_catalog USING (filter_id)
GROUP BY ALL
