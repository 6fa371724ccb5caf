-- One day's heart rate and power per rider with the age-predicted maximum (birth year 1994).
SELECT rider_id, local_timestamp, heart_rate, power, CAST(220 - (year($day) - 1994) AS BIGINT) AS max_heart_rate
FROM $augmented_samples WHERE date = $day
ORDER BY rider_id, local_timestamp
