SELECT filter_id, region, timestamp_ms, merged.mwh AS value, merged.fetched_at,
       CASE
           WHEN stored.mwh IS NULL THEN 'inserted'
           WHEN stored.mwh <> merged.mwh OR stored.fetched_at <> merged.fetched_at THEN 'updated'
           ELSE 'unchanged'
       END AS action
FROM $merged_points AS merged
LEFT JOIN $clean_points AS stored USING (filter_id, region, timestamp_ms)
