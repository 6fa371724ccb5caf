-- Daily heart-rate zone mart. A sample's band is one more than the number of limits it has reached.
WITH banded AS (
    SELECT rider_id, date, 1 + len(list_filter([0.6, 0.7, 0.8, 0.9], lambda lower: percent_of_max_hr >= lower)) AS band FROM $hr_intensity_samples
),
counted AS (
    SELECT rider_id, date, count(*) AS n,
           count(*) FILTER (band = 1) AS time_zone_1, count(*) FILTER (band = 2) AS time_zone_2, count(*) FILTER (band = 3) AS time_zone_3,
           count(*) FILTER (band = 4) AS time_zone_4, count(*) FILTER (band = 5) AS time_zone_5
    FROM banded GROUP BY rider_id, date
)
SELECT * EXCLUDE (n), time_zone_1 / n AS percentage_time_zone_1, time_zone_2 / n AS percentage_time_zone_2,
       time_zone_3 / n AS percentage_time_zone_3, time_zone_4 / n AS percentage_time_zone_4, time_zone_5 / n AS percentage_time_zone_5
FROM counted
