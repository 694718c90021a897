WITH prices AS (SELECT * FROM $daily_values WHERE filter_id IN (254, 4169))
SELECT own.region, own.filter_id, year(own.date)::INTEGER AS year,
       row_number() OVER (
           PARTITION BY own.region, own.filter_id, year(own.date) ORDER BY own.value DESC, own.date
       )::INTEGER AS rank,
       own.date, own.value AS price, other.value AS other_price
FROM prices AS own
LEFT JOIN prices AS other
       ON other.region = own.region AND other.date = own.date AND other.filter_id <> own.filter_id
QUALIFY rank <= 5
