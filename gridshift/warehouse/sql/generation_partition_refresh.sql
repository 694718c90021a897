WITH ids AS (
    SELECT filter_id FROM series_catalog WHERE starts_with(category, 'generation')
), touched AS (
    SELECT timezone('Europe/Berlin', timezone('UTC', epoch_ms(timestamp_ms)))::DATE AS date
    FROM $landing_load AS line
    JOIN ids USING (filter_id)
    WHERE value IS NOT NULL
)
SELECT date, count(stored.mwh) AS rows_before, count(*) AS rows_after,
       coalesce(sum(stored.mwh), 0) AS mwh_before, sum(merged.mwh) AS mwh_after
FROM $merged_points AS merged
JOIN ids USING (filter_id)
LEFT JOIN $clean_points AS stored USING (filter_id, region, timestamp_ms, date)
WHERE date IN (SELECT date FROM touched)
GROUP BY date
