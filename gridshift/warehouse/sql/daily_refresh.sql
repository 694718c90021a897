WITH appended AS (
    SELECT * FROM raw_points
    UNION ALL BY NAME
    SELECT * EXCLUDE (run_id)
    FROM $fetch_to_landing
    WHERE run_id IN (SELECT run_id FROM fetch_runs WHERE run_kind = 'daily')
)
SELECT date, de_avg_price_eur_mwh, fr_avg_price_eur_mwh, de_fr_price_spread
FROM (WITH raw_points AS (SELECT * FROM appended) SELECT * FROM $daily_prices)
