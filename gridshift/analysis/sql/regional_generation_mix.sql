SELECT region, filter_id, comparison_window, filter_name_en AS energy_source,
       count(*) AS days_in_period, avg(value / 1000) AS avg_gwh_per_day,
       sum(value / 1000) AS total_gwh_period,
       100 * avg(value) / nullif(
           sum(avg(value)) FILTER (starts_with(category, 'generation'))
               OVER (PARTITION BY region, comparison_window), 0
       ) AS pct_of_generation_mix
FROM $window_values AS daily
JOIN series_catalog USING (filter_id)
WHERE category <> 'price'
GROUP BY region, filter_id, comparison_window, filter_name_en, category
