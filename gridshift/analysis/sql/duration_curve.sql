SELECT filter_id, region, resolution, phaseout_period,
       unnest(range(0, 101, 10))::INTEGER AS percentile, points, unnest(deciles) AS value
FROM (
    SELECT filter_id, region, resolution, phaseout_period, count(*) AS points,
           quantile_cont(value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]) AS deciles
    FROM $current_points
    GROUP BY ALL
)
