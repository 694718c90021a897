WITH gaps AS (
    SELECT *, epoch_ms(gap_start_ms)::DATE AS first_day,
           if(resolution = 'day', epoch_ms(gap_end_ms)::DATE - 1, epoch_ms(gap_end_ms - 1)::DATE)
               AS last_day
    FROM $series_gaps
), marked AS (
    SELECT *, first_day - lag(last_day) OVER (
        PARTITION BY filter_id, region, resolution ORDER BY gap_start_ms
    ) <= 1 AS continues
    FROM gaps
), requests AS (
    SELECT *, max(first_day) FILTER (continues IS NOT TRUE) OVER (
        PARTITION BY filter_id, region, resolution ORDER BY gap_start_ms
    ) AS start_date
    FROM marked
)
SELECT filter_id, region, resolution, start_date, max(last_day) AS end_date, count(*) AS gaps,
       sum(missing_slots)::BIGINT AS missing_slots
FROM requests
GROUP BY ALL
