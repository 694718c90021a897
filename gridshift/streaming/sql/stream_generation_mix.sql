SELECT region, filter_id, 'year_' || phaseout_period AS comparison_window,
       filter_name_en AS energy_source, count(*) AS points, avg(value / 1000) AS avg_gwh_per_day,
       100 * avg(value) / nullif(sum(avg(value)) OVER (PARTITION BY region, phaseout_period), 0)
           AS pct_of_generation_mix
FROM $current_points AS point
JOIN series_catalog USING (filter_id)
WHERE resolution = 'day' AND starts_with(category, 'generation')
  AND date BETWEEN DATE '2022-04-15' AND DATE '2024-04-13'
GROUP BY region, filter_id, phaseout_period, filter_name_en
