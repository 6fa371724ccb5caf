-- Performance maxima and sample means for every rider and year of a dated sample.
SELECT rider_id, CAST(year(date) AS INTEGER) AS year,
       CAST(max(heart_rate) AS DOUBLE) AS max_heart_rate, round(avg(heart_rate)) AS avg_heart_rate,
       CAST(max(cadence) AS DOUBLE) AS max_cadence, round(avg(cadence)) AS avg_cadence,
       CAST(max(power) AS DOUBLE) AS max_power, round(avg(power)) AS avg_power,
       round(max(speed_kmh) * 10) / 10 AS max_speed, round(avg(speed_kmh) * 10) / 10 AS avg_speed
FROM $augmented_samples WHERE date IS NOT NULL
GROUP BY rider_id, year(date)
