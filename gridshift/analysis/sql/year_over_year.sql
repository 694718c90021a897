WITH monthly AS (
    SELECT filter_id, region, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
           count(*) AS days, avg(value) AS mean_value
    FROM $daily_values
    GROUP BY ALL
), shifted AS (
    SELECT filter_id, region, year + 1 AS year, month, mean_value AS prior_mean FROM monthly
)
SELECT monthly.*, prior_mean,
       if(abs(prior_mean) > 1e-9, 100 * (mean_value - prior_mean) / abs(prior_mean), NULL)
           AS pct_change
FROM monthly
LEFT JOIN shifted USING (filter_id, region, year, month)
