SELECT 'series_catalog' AS relation, 'table' AS materialized, count(*) AS row_count
FROM series_catalog
UNION ALL SELECT 'clean_points', 'view', count(*) FROM $clean_points
UNION ALL SELECT 'daily_generation', 'table', count(*) FROM $daily_generation
UNION ALL SELECT 'daily_prices_base', 'table', count(*) FROM $daily_prices_base
UNION ALL SELECT 'generation_mix', 'table', count(*) FROM $generation_mix
UNION ALL SELECT 'daily_prices', 'table', count(*) FROM $daily_prices
