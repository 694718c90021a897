SELECT region, filter_id, phaseout_period, count(*) AS days, sum(value) AS mwh,
       sum(value * price) / nullif(sum(value), 0) AS capture_price, avg(price) AS mean_price
FROM $daily_values AS daily
JOIN series_catalog USING (filter_id)
JOIN (SELECT region, date, value AS price FROM $daily_values WHERE filter_id = 4169) AS prices
    USING (region, date)
WHERE starts_with(category, 'generation')
GROUP BY ALL
