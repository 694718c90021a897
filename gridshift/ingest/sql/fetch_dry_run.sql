SELECT run_id, filter_id,
       row_number() OVER (series ORDER BY timestamp_ms, value NULLS LAST)::INTEGER AS "position",
       timestamp_ms, value, count(*) OVER series AS total_records
FROM $fetch_to_landing
WINDOW series AS (PARTITION BY run_id, filter_id)
QUALIFY "position" <= 3
