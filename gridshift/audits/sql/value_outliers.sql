SELECT filter_id, region, date, value, list_median(nearby) AS median, list_mad(nearby) AS mad
FROM (
    SELECT *, list(value) OVER (
        PARTITION BY filter_id, region ORDER BY date
        RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 14 DAYS FOLLOWING
    ) AS nearby
    FROM $daily_values
)
WHERE len(nearby) >= 15 AND mad > 0 AND abs(value - median) > 5 * 1.4826 * mad
