SELECT filter_id, filter_name_en AS energy_source, filter_name_de AS energy_source_de, category,
       region, date, year, month, mwh,
       if(date < DATE '2023-04-15', 'before', 'after') AS phaseout_period,
       CASE
           WHEN date BETWEEN DATE '2022-04-15' AND DATE '2023-04-14' THEN 'year_before'
           WHEN date BETWEEN DATE '2023-04-15' AND DATE '2024-04-13' THEN 'year_after'
           ELSE 'outside_comparison_window'
       END AS comparison_window
FROM $clean_points AS point
LEFT JOIN series_catalog USING (filter_id)
WHERE region = 'DE' AND year BETWEEN 2022 AND 2026
  AND (filter_id = 410 OR filter_id BETWEEN 1223 AND 1228 OR filter_id BETWEEN 4066 AND 4071)
