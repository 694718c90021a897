WITH changes AS (
    SELECT region, filter_id, filter_name_en AS energy_source, category,
           avg(value) FILTER (comparison_window = 'year_before') / 1000 AS gwh_before,
           avg(value) FILTER (comparison_window = 'year_after') / 1000 AS gwh_after,
           coalesce(gwh_after, 0) - coalesce(gwh_before, 0) AS gwh_change
    FROM $window_values AS daily
    JOIN series_catalog USING (filter_id)
    WHERE starts_with(category, 'generation')
    GROUP BY region, filter_id, filter_name_en, category
), losses AS (
    SELECT region, -sum(gwh_change) AS loss
    FROM changes
    WHERE category = 'generation_nuclear'
    GROUP BY region
    HAVING loss > 0
)
SELECT changes.* EXCLUDE (category), 100 * gwh_change / loss AS pct_of_nuclear_loss
FROM changes
LEFT JOIN losses USING (region)
