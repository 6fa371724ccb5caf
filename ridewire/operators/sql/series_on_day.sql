-- One day's per-second series per rider, oldest first.
SELECT rider_id, local_timestamp, time, power, cadence, heart_rate, speed_kmh
FROM $augmented_samples WHERE date = $day
ORDER BY rider_id, local_timestamp
