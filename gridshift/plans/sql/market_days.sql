-- The home price, consumption and renewable output of each region and date.
SELECT region, date, phaseout_period,
       max(value) FILTER (filter_id = 4169) AS price,
       max(value) FILTER (filter_id = 410) AS consumption,
       sum(value) FILTER (category = 'generation_renewable') AS renewable
FROM $daily_values AS daily
LEFT JOIN series_catalog USING (filter_id)
GROUP BY ALL
