-- Training totals of one year per rider present in the samples.
WITH riders AS (SELECT DISTINCT rider_id FROM ride_samples),
t AS (
    SELECT rider_id,
           count(DISTINCT date) AS sessions,
           sum(CAST(distance_km AS DECIMAL(20, 1))) AS dist,
           count(distance_km) AS n_dist,
           avg(duration) AS avg_duration_seconds
    FROM $training_by_rider_day WHERE year(date) = $year GROUP BY rider_id
)
SELECT r.rider_id,
       CAST(coalesce(t.sessions, 0) AS BIGINT) AS total_sessions,
       round(CAST(t.dist AS DOUBLE) * 100) / 100 AS total_distance_km,
       ((2 * CAST(t.dist * 100 AS BIGINT) + t.n_dist) // (2 * t.n_dist)) / 100 AS avg_distance_km,
       t.avg_duration_seconds
FROM riders r LEFT JOIN t ON r.rider_id = t.rider_id
