SELECT filter_id, region, date, value, count(*) OVER recent AS days_present,
       avg(value) OVER recent AS mean_30d, min(value) OVER recent AS min_30d,
       max(value) OVER recent AS max_30d
FROM $daily_values
WINDOW recent AS (PARTITION BY filter_id, region ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
