WITH periods AS (
    SELECT study_id, floor((date - cutoff_date) / 28)::INTEGER AS period,
           count(*) AS days, avg(spread) AS mean_spread
    FROM study_settings
    JOIN $daily_price_pairs AS pair USING (region)
    WHERE date BETWEEN start_date AND end_date AND date - cutoff_date BETWEEN -364 AND 363
    GROUP BY ALL
)
SELECT periods.*, periods.mean_spread - eve.mean_spread AS change
FROM periods
LEFT JOIN periods AS eve ON eve.study_id = periods.study_id AND eve.period = -1
