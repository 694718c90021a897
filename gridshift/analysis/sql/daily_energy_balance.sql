SELECT region, date,
       sum(if(category = 'generation_renewable', value, 0)) AS renewable_mwh,
       sum(if(category = 'generation_fossil', value, 0)) AS fossil_mwh,
       sum(if(category = 'generation_nuclear', value, 0)) AS nuclear_mwh,
       sum(if(category <> 'consumption', value, 0)) AS generation_mwh,
       sum(value) FILTER (category = 'consumption') AS consumption_mwh,
       consumption_mwh - renewable_mwh AS residual_load_mwh,
       generation_mwh - consumption_mwh AS surplus_mwh,
       100 * renewable_mwh / nullif(generation_mwh, 0) AS renewable_pct
FROM $daily_values AS daily
JOIN series_catalog USING (filter_id)
WHERE category = 'consumption' OR starts_with(category, 'generation')
GROUP BY region, date
