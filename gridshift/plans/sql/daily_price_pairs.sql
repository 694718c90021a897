-- The regions and dates that have both daily prices.
SELECT region, date, de.phaseout_period, de.value AS de_price, fr.value AS fr_price,
       de.value - fr.value AS spread
FROM $daily_values AS de
JOIN $daily_values AS fr USING (region, date)
WHERE de.filter_id = 4169 AND fr.filter_id = 254
