-- The daily values in the 365 days before and after the cut-off.
SELECT *, 'year_' || phaseout_period AS comparison_window
FROM $daily_values
WHERE date BETWEEN DATE '2022-04-15' AND DATE '2024-04-13'
