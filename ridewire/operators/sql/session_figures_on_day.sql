-- One day's session figures per rider from the training mart.
SELECT rider_id, distance_km, duration, max_heart_rate, avg_heart_rate, max_cadence, avg_cadence,
       max_power, avg_power, max_speed_kmh AS max_speed, avg_speed_kmh AS avg_speed
FROM $training_by_rider_day
WHERE date = $day
