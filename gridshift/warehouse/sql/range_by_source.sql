SELECT region, filter_id, filter_name_en AS energy_source, count(*) AS points,
       count(DISTINCT date) AS days, sum(mwh / 1000) AS total_gwh
FROM $clean_points AS point
JOIN series_catalog USING (filter_id)
WHERE category <> 'price' AND date BETWEEN DATE '2023-01-01' AND DATE '2023-06-30'
GROUP BY ALL
