SELECT filter_id, region, fine.resolution, date, value AS published, day_value AS rolled_up,
       abs(day_value - value) <= 0.01 * abs(value) + 0.000001 AS agrees
FROM $subdaily_to_daily AS fine
JOIN $current_points AS daily USING (filter_id, region, date)
WHERE complete AND daily.resolution = 'day'
  AND timestamp_ms = epoch_ms(timezone('Europe/Berlin', date::TIMESTAMP))
