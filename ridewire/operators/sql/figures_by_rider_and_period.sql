-- Period figures of each rider for all years together and for each year with training.
WITH labels AS (
    SELECT DISTINCT rider_id, 'All Years' AS period, NULL AS year FROM ride_samples
    UNION ALL SELECT DISTINCT rider_id, CAST(year(date) AS VARCHAR), year(date) FROM $training_by_rider_day WHERE date IS NOT NULL
),
t AS (
    SELECT l.rider_id, l.period, count(date) AS sessions, sum(CAST(distance_km AS DECIMAL(20, 1))) AS dist, count(distance_km) AS n_dist, avg(duration) AS avg_duration_seconds
    FROM labels l JOIN $training_by_rider_day d ON d.rider_id = l.rider_id AND (l.year IS NULL OR year(d.date) = l.year) GROUP BY ALL
),
p AS (
    SELECT l.rider_id, l.period, max(heart_rate) AS max_hr, avg(heart_rate) AS avg_hr, max(cadence) AS max_cad, avg(cadence) AS avg_cad,
           max(power) AS max_pw, avg(power) AS avg_pw, max(speed_kmh) AS max_sp, avg(speed_kmh) AS avg_sp
    FROM labels l JOIN $augmented_samples a ON a.rider_id = l.rider_id AND (l.year IS NULL OR year(a.date) = l.year) GROUP BY ALL
),
z AS (
    SELECT l.rider_id, l.period, sum(time_zone_1) AS s1, sum(time_zone_2) AS s2, sum(time_zone_3) AS s3, sum(time_zone_4) AS s4, sum(time_zone_5) AS s5,
           sum(time_zone_1 + time_zone_2 + time_zone_3 + time_zone_4 + time_zone_5) AS n
    FROM labels l JOIN $zones_by_rider_day d ON d.rider_id = l.rider_id AND (l.year IS NULL OR year(d.date) = l.year) GROUP BY ALL
)
SELECT rider_id, period, sessions AS total_sessions,
       round(CAST(dist AS DOUBLE) * 100) / 100 AS total_distance_km,
       ((2 * CAST(dist * 100 AS BIGINT) + n_dist) // (2 * n_dist)) / 100 AS avg_distance_km,
       avg_duration_seconds,
       CAST(max_hr AS DOUBLE) AS max_heart_rate, round(avg_hr) AS avg_heart_rate, CAST(max_cad AS DOUBLE) AS max_cadence, round(avg_cad) AS avg_cadence,
       CAST(max_pw AS DOUBLE) AS max_power, round(avg_pw) AS avg_power, round(max_sp * 10) / 10 AS max_speed, round(avg_sp * 10) / 10 AS avg_speed,
       ((20000 * s1 + n) // (2 * n)) / 100 AS zone_1, ((20000 * s2 + n) // (2 * n)) / 100 AS zone_2, ((20000 * s3 + n) // (2 * n)) / 100 AS zone_3,
       ((20000 * s4 + n) // (2 * n)) / 100 AS zone_4, ((20000 * s5 + n) // (2 * n)) / 100 AS zone_5
FROM t LEFT JOIN p USING (rider_id, period) LEFT JOIN z USING (rider_id, period)
