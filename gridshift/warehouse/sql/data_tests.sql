WITH declared(relation, names) AS (
    VALUES
        ('series_catalog', ['filter_id', 'filter_name_en', 'category']),
        ('clean_points', ['filter_id', 'region', 'date', 'mwh']),
        ('daily_generation',
         ['filter_id', 'energy_source', 'date', 'mwh', 'phaseout_period', 'comparison_window']),
        ('daily_prices_base', ['date', 'country', 'eur_per_mwh']),
        ('generation_mix', ['energy_source', 'comparison_window', 'avg_gwh_per_day']),
        ('daily_prices', ['date', 'de_avg_price_eur_mwh', 'fr_avg_price_eur_mwh'])
), records AS (
    SELECT 'series_catalog' AS relation, to_json(t) AS record FROM series_catalog AS t
    UNION ALL SELECT 'clean_points', to_json(t) FROM $clean_points AS t
    UNION ALL SELECT 'daily_generation', to_json(t) FROM $daily_generation AS t
    UNION ALL SELECT 'daily_prices_base', to_json(t) FROM $daily_prices_base AS t
    UNION ALL SELECT 'generation_mix', to_json(t) FROM $generation_mix AS t
    UNION ALL SELECT 'daily_prices', to_json(t) FROM $daily_prices AS t
), outcomes AS (
    SELECT relation, column_name, 'not_null' AS test,
           count(record) - count(record ->> column_name) AS failures
    FROM (SELECT relation, unnest(names) AS column_name FROM declared)
    LEFT JOIN records USING (relation)
    GROUP BY relation, column_name
    UNION ALL
    SELECT 'series_catalog', 'filter_id', 'unique', count(filter_id)
    FROM (SELECT filter_id FROM series_catalog GROUP BY filter_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'daily_prices', 'date', 'unique', count(date)
    FROM (SELECT date FROM $daily_prices GROUP BY date HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed
FROM outcomes
