-- Each run with its range of whole UTC days in epoch milliseconds.
SELECT run_id, run_kind, filter_id, resolution,
       epoch_ms(coalesce(start_date, day_before)::TIMESTAMP) AS range_start_ms,
       epoch_ms(coalesce(end_date, day_before)::TIMESTAMP) + 86399999 AS range_end_ms
FROM (SELECT *, timezone('UTC', started_at)::DATE - 1 AS day_before FROM fetch_runs)
