SELECT region, phaseout_period,
       10 * least(greatest(floor(10 - 10 * renewable / consumption + 1e-9), 0), 9)::INTEGER
           AS residual_pct,
       count(*) AS days, avg(price) AS mean_price, count(*) FILTER (price < 0) AS negative_days
FROM $whole_market_days
WHERE price IS NOT NULL AND renewable IS NOT NULL AND consumption > 0
GROUP BY ALL
