WITH fits AS (
    SELECT region, regr_intercept(de_price, fr_price) AS intercept,
           regr_slope(de_price, fr_price) AS slope, count(*) AS training_days
    FROM $daily_price_pairs
    WHERE phaseout_period = 'before'
    GROUP BY region
    HAVING count(*) >= 30 AND count(DISTINCT fr_price) > 1
)
SELECT region, date, de_price, fr_price, intercept + slope * fr_price AS expected_price,
       de_price - expected_price AS excess, training_days
FROM $daily_price_pairs AS pairs
JOIN fits USING (region)
WHERE phaseout_period = 'after'
