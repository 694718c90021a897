WITH scarce AS (
    SELECT *, lag(date) OVER (PARTITION BY region ORDER BY date) IS DISTINCT FROM date - 1 AS opens
    FROM $whole_market_days
    WHERE consumption > 0 AND renewable < 0.3::DOUBLE * consumption
), spells AS (
    SELECT *, max(date) FILTER (opens) OVER (PARTITION BY region ORDER BY date) AS first_date
    FROM scarce
)
SELECT region, first_date, max(date) AS last_date, count(*) AS days,
       sum(renewable) / sum(consumption) AS renewable_cover,
       sum(consumption - renewable) AS residual_load_mwh
FROM spells
GROUP BY region, first_date
HAVING count(*) >= 3
