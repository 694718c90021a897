SELECT study_id, filter_id, count(*) FILTER (date < cutoff_date) AS days_before,
       count(*) FILTER (date >= cutoff_date) AS days_after,
       avg(value) FILTER (date < cutoff_date) AS mean_before,
       avg(value) FILTER (date >= cutoff_date) AS mean_after, mean_after - mean_before AS change
FROM study_settings
JOIN $daily_values AS daily USING (region)
WHERE date BETWEEN start_date AND end_date AND date - cutoff_date BETWEEN -365 AND 364
GROUP BY study_id, filter_id
