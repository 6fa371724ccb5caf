-- Zone shares (0-100, 2 places) for every rider and year with zone rows.
WITH s AS (
    SELECT rider_id, CAST(year(date) AS INTEGER) AS year, sum(time_zone_1) AS s1, sum(time_zone_2) AS s2,
           sum(time_zone_3) AS s3, sum(time_zone_4) AS s4, sum(time_zone_5) AS s5,
           sum(time_zone_1 + time_zone_2 + time_zone_3 + time_zone_4 + time_zone_5) AS n
    FROM $zones_by_rider_day GROUP BY rider_id, year(date)
),
w AS (
    SELECT rider_id, year,
           ((20000 * s1 + n) // (2 * n)) / 100 AS "Zone 1",
           ((20000 * s2 + n) // (2 * n)) / 100 AS "Zone 2",
           ((20000 * s3 + n) // (2 * n)) / 100 AS "Zone 3",
           ((20000 * s4 + n) // (2 * n)) / 100 AS "Zone 4",
           ((20000 * s5 + n) // (2 * n)) / 100 AS "Zone 5"
    FROM s
)
SELECT * FROM w UNPIVOT INCLUDE NULLS (percentage FOR zone_name IN ("Zone 1", "Zone 2", "Zone 3", "Zone 4", "Zone 5"))
