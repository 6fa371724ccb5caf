-- Performance maxima and sample means of one year per rider present in the samples.
WITH riders AS (SELECT DISTINCT rider_id FROM ride_samples),
p AS (
    SELECT rider_id,
           CAST(max(heart_rate) AS DOUBLE) AS max_heart_rate, round(avg(heart_rate)) AS avg_heart_rate,
           CAST(max(cadence) AS DOUBLE) AS max_cadence, round(avg(cadence)) AS avg_cadence,
           CAST(max(power) AS DOUBLE) AS max_power, round(avg(power)) AS avg_power,
           round(max(speed_kmh) * 10) / 10 AS max_speed, round(avg(speed_kmh) * 10) / 10 AS avg_speed
    FROM $augmented_samples WHERE year(date) = $year GROUP BY rider_id
)
SELECT r.rider_id, p.max_heart_rate, p.avg_heart_rate, p.max_cadence, p.avg_cadence,
       p.max_power, p.avg_power, p.max_speed, p.avg_speed
FROM riders r LEFT JOIN p ON r.rider_id = p.rider_id
