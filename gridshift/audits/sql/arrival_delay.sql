WITH delays AS (
    SELECT filter_id, region, resolution, timestamp_ms, date,
           min((epoch_us(fetched_at) - timestamp_ms * 1000) / 3.6e9) FILTER (value IS NOT NULL)
               AS delay
    FROM $dated_points
    GROUP BY ALL
)
SELECT region, resolution, date_trunc('month', date)::DATE AS month, count(*) AS points,
       count(*) - count(delay) AS never_valued, median(delay) AS median_delay_hours,
       max(delay) AS max_delay_hours
FROM delays
GROUP BY ALL
