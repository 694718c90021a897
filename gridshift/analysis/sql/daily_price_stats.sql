SELECT date, country, phaseout_period, avg(eur_per_mwh) AS avg_price,
       min(eur_per_mwh) AS min_price, max(eur_per_mwh) AS max_price,
       count(*) FILTER (eur_per_mwh < 0) AS negative_points, count(*) AS total_points
FROM $daily_prices_base
GROUP BY ALL
