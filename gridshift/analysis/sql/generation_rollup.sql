SELECT region, coalesce(kind, 'all') AS category, coalesce(in_month, in_year, 'all') AS period,
       sum(value / 1000) AS total_gwh, count(DISTINCT date) AS days,
       count(DISTINCT filter_id) AS sources
FROM (
    SELECT daily.*, category AS kind,
           strftime(date, '%Y') AS in_year, strftime(date, '%Y-%m') AS in_month
    FROM $daily_values AS daily
    JOIN series_catalog USING (filter_id)
    WHERE starts_with(category, 'generation')
)
GROUP BY region, ROLLUP (kind), ROLLUP (in_year, in_month)
