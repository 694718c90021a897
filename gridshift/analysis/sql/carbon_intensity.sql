WITH generation AS (
    SELECT * FROM $daily_values AS daily
    SEMI JOIN (FROM series_catalog WHERE starts_with(category, 'generation')) USING (filter_id)
), sources AS (
    SELECT region, filter_id, comparison_window,
           coalesce(avg(value) FILTER (date BETWEEN opens AND closes), avg(value)) / 1000 AS gwh,
           least(max(date), closes) - greatest(min(date), opens) + 1 AS live_days,
           least(max(max(date)) OVER (PARTITION BY region), closes)
               - greatest(min(min(date)) OVER (PARTITION BY region), opens) + 1 AS region_days
    FROM generation, (
        VALUES ('year_before', DATE '2022-04-15', DATE '2023-04-14'),
               ('year_after', DATE '2023-04-15', DATE '2024-04-13')
    ) AS windows (comparison_window, opens, closes)
    GROUP BY region, filter_id, comparison_window, opens, closes
)
SELECT region, comparison_window, sum(gwh * live_days / region_days) AS gwh_per_day,
       sum(gwh * live_days / region_days * CASE filter_id
           WHEN 1223 THEN 1.1 WHEN 1227 THEN 0.75 WHEN 4069 THEN 0.85 WHEN 4071 THEN 0.4 ELSE 0
       END) AS kt_co2_per_day,
       1000 * kt_co2_per_day / nullif(gwh_per_day, 0) AS g_co2_per_kwh
FROM sources
WHERE live_days > 0
GROUP BY region, comparison_window
