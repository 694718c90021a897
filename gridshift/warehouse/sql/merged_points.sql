-- The clean points once the accepted landed lines compete with the raw table.
WITH loaded AS (SELECT * FROM raw_points UNION ALL BY NAME SELECT * FROM $landing_load)
SELECT *
FROM (WITH raw_points AS (SELECT * FROM loaded) SELECT * FROM $clean_points)
