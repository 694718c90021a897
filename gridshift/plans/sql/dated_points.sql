-- Every raw row with its market date.
SELECT *, timezone('Europe/Berlin', timezone('UTC', epoch_ms(timestamp_ms)))::DATE AS date
FROM raw_points
