SELECT region, date_trunc('month', date)::DATE AS month, count(*) AS days,
       count(*) FILTER (spread = 0) AS equal_days, avg(abs(spread)) AS mean_abs_spread,
       stddev_samp(de_price) AS de_stddev, stddev_samp(fr_price) AS fr_stddev,
       if(count(DISTINCT de_price) > 1 AND count(DISTINCT fr_price) > 1,
          corr(de_price, fr_price), NULL) AS correlation
FROM $daily_price_pairs
GROUP BY ALL
