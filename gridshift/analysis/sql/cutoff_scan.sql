SELECT filter_id, region, date AS cutoff_date,
       count(*) OVER earlier AS days_before, count(*) OVER later AS days_after,
       avg(value) OVER earlier AS mean_before, avg(value) OVER later AS mean_after
FROM $daily_values
WINDOW series AS (PARTITION BY filter_id, region ORDER BY date - DATE '1970-01-01'),
       earlier AS (series RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING),
       later AS (series RANGE BETWEEN CURRENT ROW AND 364 FOLLOWING)
QUALIFY days_before >= 30 AND days_after >= 30
