WITH daily AS $daily_values,
calendar AS (
    SELECT filter_id, region,
           unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily
    GROUP BY filter_id, region
), bracketed AS (
    SELECT calendar.*, low.date AS low_date, low.value AS low_value,
           high.date - low.date AS span, high.value - low.value AS rise
    FROM calendar
    ASOF JOIN daily AS low
      ON low.filter_id = calendar.filter_id AND low.region = calendar.region
     AND calendar.date >= low.date
    ASOF JOIN daily AS high
      ON high.filter_id = calendar.filter_id AND high.region = calendar.region
     AND calendar.date <= high.date
)
SELECT filter_id, region, date,
       CASE WHEN span = 0 THEN low_value
            WHEN span <= 8 THEN low_value + rise * (date - low_date) / span END AS value,
       CASE WHEN span = 0 THEN 'observed' WHEN span <= 8 THEN 'filled' ELSE 'missing' END AS origin
FROM bracketed
