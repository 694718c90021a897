SELECT region, phaseout_period, count(*) AS days, avg(de_price) AS de_mean,
       avg(fr_price) AS fr_mean, avg(spread) AS mean_spread,
       count(*) FILTER (spread > 0) AS premium_days, avg(if(spread > 0, 1, 0)) AS premium_share
FROM $daily_price_pairs
WHERE year(date) BETWEEN 2022 AND 2026
GROUP BY ALL
