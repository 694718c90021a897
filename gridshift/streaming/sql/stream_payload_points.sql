SELECT DISTINCT filter_id, region, resolution, timestamp_ms, value,
       timezone('Europe/Berlin', timezone('UTC', epoch_ms(timestamp_ms)))::DATE AS date
FROM $payload_points
WHERE value IS NOT NULL
