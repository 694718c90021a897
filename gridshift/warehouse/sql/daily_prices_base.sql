SELECT filter_id, filter_name_en AS price_area,
       if(filter_id = 4169, 'Germany', 'France') AS country, date, year, month, mwh AS eur_per_mwh,
       if(date < DATE '2023-04-15', 'before', 'after') AS phaseout_period
FROM $clean_points AS point
LEFT JOIN series_catalog USING (filter_id)
WHERE filter_id IN (254, 4169) AND year BETWEEN 2022 AND 2026
