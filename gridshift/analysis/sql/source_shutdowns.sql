WITH daily AS $daily_values,
last_outputs AS (
    SELECT region, filter_id, max(date) AS last_output_date FROM daily WHERE value > 0 GROUP BY ALL
), regions AS (
    SELECT region, max(date) AS last_date FROM daily GROUP BY region
)
SELECT region, filter_id, filter_name_en AS energy_source, last_output_date,
       avg(value) FILTER (last_output_date - date BETWEEN 0 AND 29) AS prior_mean_mwh,
       count(*) FILTER (date > last_output_date) AS reported_days_after
FROM daily
JOIN last_outputs USING (region, filter_id)
JOIN regions USING (region)
JOIN series_catalog USING (filter_id)
WHERE starts_with(category, 'generation') AND last_date - last_output_date >= 30
GROUP BY ALL
