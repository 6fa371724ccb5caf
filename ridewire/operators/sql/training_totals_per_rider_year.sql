-- Training totals for every rider and year with dated sessions.
SELECT rider_id, CAST(year(date) AS INTEGER) AS year,
       CAST(count(DISTINCT date) AS BIGINT) AS total_sessions,
       round(CAST(sum(CAST(distance_km AS DECIMAL(20, 1))) AS DOUBLE) * 100) / 100 AS total_distance_km,
       ((2 * CAST(sum(CAST(distance_km AS DECIMAL(20, 1))) * 100 AS BIGINT) + count(distance_km)) // (2 * count(distance_km))) / 100 AS avg_distance_km,
       avg(duration) AS avg_duration_seconds
FROM $training_by_rider_day WHERE date IS NOT NULL
GROUP BY rider_id, year(date)
