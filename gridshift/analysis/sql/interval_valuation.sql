WITH prices AS (
    SELECT region, value AS price, timestamp_ms AS start_ms,
           list_position(['quarterhour', 'hour', 'day'], resolution) AS coarseness,
           CASE resolution
               WHEN 'quarterhour' THEN timestamp_ms + 900000
               WHEN 'hour' THEN timestamp_ms + 3600000
               ELSE epoch_ms(timezone('Europe/Berlin', (date + 1)::TIMESTAMP))
           END AS end_ms
    FROM $current_points
    WHERE filter_id = 4169
), priced AS (
    SELECT filter_id, energy.region, resolution, timestamp_ms, date, value,
           first(price ORDER BY coarseness, start_ms DESC) AS price
    FROM $current_points AS energy
    JOIN series_catalog USING (filter_id)
    LEFT JOIN prices
           ON prices.region = energy.region AND start_ms <= timestamp_ms AND timestamp_ms < end_ms
    WHERE category <> 'price' AND resolution IN ('hour', 'quarterhour')
    GROUP BY ALL
)
SELECT filter_id, region, resolution, date, count(*) AS points, sum(value) AS mwh,
       count(*) - count(price) AS unpriced_points, sum(value * price) AS value_eur
FROM priced
GROUP BY ALL
