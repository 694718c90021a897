SELECT region, resolution, timestamp_ms, de.value AS de_price, fr.value AS fr_price,
       de.value - fr.value AS spread
FROM $current_points AS de
JOIN $current_points AS fr USING (region, resolution, timestamp_ms)
WHERE de.filter_id = 4169 AND fr.filter_id = 254
