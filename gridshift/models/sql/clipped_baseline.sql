WITH RECURSIVE passes AS (
    SELECT filter_id, region, comparison_window, list(value) AS everything,
           []::DOUBLE[] AS previous, list(value) AS kept, -1 AS dropping_passes
    FROM $window_values
    GROUP BY filter_id, region, comparison_window
    UNION ALL
    SELECT filter_id, region, comparison_window, everything, kept,
           list_filter(kept, lambda value: abs(value - mean) <= 3 * sigma + 0.000001),
           dropping_passes + 1
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS sigma FROM passes)
    WHERE len(kept) <> len(previous)
)
SELECT filter_id, region, comparison_window, len(everything) AS days, len(kept) AS kept_days,
       dropping_passes AS rounds, list_avg(everything) AS plain_mean, list_avg(kept) AS clipped_mean
FROM passes
WHERE len(kept) = len(previous)
