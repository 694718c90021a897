WITH used AS (
    SELECT study_id, if(date < cutoff_date, spread, NULL) AS earlier,
           if(date >= cutoff_date, spread, NULL) AS later
    FROM study_settings
    JOIN $daily_price_pairs AS pairs USING (region)
    WHERE date BETWEEN start_date AND end_date AND date - cutoff_date BETWEEN -365 AND 364
)
SELECT study_id, count(earlier) AS days_before, count(later) AS days_after,
       avg(later) - avg(earlier) AS effect,
       sqrt(var_samp(earlier) / count(earlier) + var_samp(later) / count(later)) AS std_error
FROM study_settings
LEFT JOIN used USING (study_id)
GROUP BY study_id
