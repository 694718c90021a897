SELECT region, date, filter_id, value AS mwh,
       sum(if(starts_with(category, 'generation'), value, 0)) OVER (PARTITION BY region, date)
           AS generation_mwh,
       100 * mwh / nullif(generation_mwh, 0) AS pct_of_generation
FROM $daily_values AS daily
JOIN series_catalog USING (filter_id)
WHERE category <> 'price'
