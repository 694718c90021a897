SELECT later.filter_id, later.region, count(*) AS pairs, avg(earlier.value) AS mean_before,
       avg(later.value) AS mean_after, count(*) FILTER (later.value > earlier.value) AS days_up,
       stddev_samp(later.value - earlier.value) / sqrt(count(*)) AS std_error
FROM $daily_values AS later
JOIN $daily_values AS earlier
  ON earlier.filter_id = later.filter_id AND earlier.region = later.region
 AND earlier.date = later.date - 364
WHERE later.date BETWEEN DATE '2023-04-15' AND DATE '2024-04-12'
GROUP BY ALL
