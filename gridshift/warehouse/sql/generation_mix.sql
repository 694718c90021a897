WITH sources AS (
    SELECT filter_id, energy_source, energy_source_de, category, comparison_window,
           avg(mwh / 1000) AS mean, sum(mwh / 1000) AS total, count(DISTINCT date) AS days
    FROM $daily_generation
    WHERE comparison_window <> 'outside_comparison_window'
    GROUP BY ALL
), generated AS (
    SELECT comparison_window, nullif(sum(mean), 0) AS whole
    FROM sources
    WHERE starts_with(category, 'generation')
    GROUP BY ALL
)
SELECT filter_id, energy_source, energy_source_de, category, comparison_window,
       -- The chart captions of the standard study.
       if(comparison_window = 'year_before',
          'Apr 2022 – Apr 2023 (Before phase-out)',
          'Apr 2023 – Apr 2024 (After phase-out)') AS period_label,
       round(mean + sign(mean) * 1e-9, 2) AS avg_gwh_per_day,
       round(total + sign(total) * 1e-9) AS total_gwh_period,
       days AS days_in_period,
       round(100 * mean / whole + sign(mean / whole) * 1e-9, 2) AS pct_of_generation_mix
FROM sources
LEFT JOIN generated USING (comparison_window)
