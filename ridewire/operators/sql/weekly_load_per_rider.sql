-- Per rider and ISO week: sessions, summed daily distance and duration, zone seconds.
WITH t AS ($training_by_rider_day), z AS ($zones_by_rider_day),
d AS (
    SELECT t.rider_id, t.date, t.distance_km, t.duration,
           coalesce(z.time_zone_1, 0) AS z1, coalesce(z.time_zone_2, 0) AS z2, coalesce(z.time_zone_3, 0) AS z3,
           coalesce(z.time_zone_4, 0) AS z4, coalesce(z.time_zone_5, 0) AS z5
    FROM t LEFT JOIN z ON t.rider_id = z.rider_id AND t.date = z.date
    WHERE t.date IS NOT NULL
)
SELECT rider_id,
       CAST(date_trunc('week', date) AS DATE) AS week_start,
       CAST(isoyear(date) AS INTEGER) AS iso_year,
       CAST(week(date) AS INTEGER) AS iso_week,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(sum(CAST(distance_km AS DECIMAL(20, 1))) AS DOUBLE) AS distance_km,
       CAST(sum(duration) AS BIGINT) AS duration_seconds,
       CAST(sum(z1) AS BIGINT) AS time_zone_1,
       CAST(sum(z2) AS BIGINT) AS time_zone_2,
       CAST(sum(z3) AS BIGINT) AS time_zone_3,
       CAST(sum(z4) AS BIGINT) AS time_zone_4,
       CAST(sum(z5) AS BIGINT) AS time_zone_5
FROM d
GROUP BY rider_id, date_trunc('week', date), isoyear(date), week(date)
