-- All-time training totals, performance figures and latest date per rider.
WITH tr AS ($training_by_rider_day),
t AS (
    SELECT rider_id,
           count(DISTINCT date) AS total_sessions,
           round(CAST(sum(CAST(distance_km AS DECIMAL(20, 1))) AS DOUBLE) * 100) / 100 AS total_distance_km,
           ((2 * CAST(sum(CAST(distance_km AS DECIMAL(20, 1))) * 100 AS BIGINT) + count(distance_km)) // (2 * count(distance_km))) / 100 AS avg_distance_km,
           avg(duration) AS avg_duration_seconds,
           max(date) AS latest_date
    FROM tr GROUP BY rider_id
),
p AS (
    SELECT rider_id,
           CAST(max(heart_rate) AS DOUBLE) AS max_heart_rate, round(avg(heart_rate)) AS avg_heart_rate,
           CAST(max(cadence) AS DOUBLE) AS max_cadence, round(avg(cadence)) AS avg_cadence,
           CAST(max(power) AS DOUBLE) AS max_power, round(avg(power)) AS avg_power,
           round(max(speed_kmh) * 10) / 10 AS max_speed, round(avg(speed_kmh) * 10) / 10 AS avg_speed
    FROM $augmented_samples GROUP BY rider_id
)
SELECT t.rider_id, CAST(total_sessions AS BIGINT) AS total_sessions, total_distance_km, avg_distance_km,
       avg_duration_seconds, max_heart_rate, avg_heart_rate, max_cadence, avg_cadence, max_power, avg_power,
       max_speed, avg_speed, latest_date
FROM t LEFT JOIN p ON t.rider_id = p.rider_id
