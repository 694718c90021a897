SELECT region, comparison_window, category, count(*) AS sources,
       sum(avg_gwh_per_day) AS avg_gwh_per_day, sum(pct_of_generation_mix) AS pct_of_generation
FROM $regional_generation_mix AS mix
JOIN series_catalog USING (filter_id)
WHERE starts_with(category, 'generation')
GROUP BY region, comparison_window, category
