SELECT *, de_price - fr_price AS spread, avg(de_price) OVER recent AS de_price_30d_avg,
       avg(fr_price) OVER recent AS fr_price_30d_avg
FROM (
    SELECT region, date, phaseout_period, max(value) FILTER (filter_id = 4169) AS de_price,
           max(value) FILTER (filter_id = 254) AS fr_price
    FROM $daily_values
    WHERE filter_id IN (254, 4169) AND year(date) BETWEEN 2022 AND 2026
    GROUP BY ALL
)
WINDOW recent AS (PARTITION BY region ORDER BY date ROWS 29 PRECEDING)
