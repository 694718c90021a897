WITH raw_points AS (
    SELECT *
    FROM $fetch_to_landing
    WHERE resolution = 'day'
      AND run_id IN (SELECT run_id FROM fetch_runs WHERE run_kind = 'backfill')
)
SELECT region, filter_id,
       if(date < DATE '2023-04-15', 'year_before', 'year_after') AS comparison_window,
       filter_name_en AS energy_source, avg(mwh / 1000) AS avg_gwh_per_day,
       count(DISTINCT date) AS days_in_period
FROM $clean_points AS point
JOIN series_catalog USING (filter_id)
WHERE category <> 'price' AND date BETWEEN DATE '2022-04-15' AND DATE '2024-04-13'
GROUP BY ALL
