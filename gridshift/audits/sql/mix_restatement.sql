WITH known AS (
    SELECT * FROM raw_points WHERE fetched_at <= TIMESTAMPTZ '2024-05-01 00:00:00+00'
), published AS (
    WITH raw_points AS (SELECT * FROM known) SELECT * FROM $regional_generation_mix
)
SELECT region, filter_id, comparison_window,
       coalesce(published.days_in_period, 0) AS days_then, latest.days_in_period AS days_now,
       published.avg_gwh_per_day AS gwh_per_day_then, latest.avg_gwh_per_day AS gwh_per_day_now,
       latest.avg_gwh_per_day - published.avg_gwh_per_day AS restated_by
FROM $regional_generation_mix AS latest
LEFT JOIN published USING (region, filter_id, comparison_window)
