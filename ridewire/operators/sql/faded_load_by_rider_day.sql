-- Daily load of each rider, and the sums of all loads so far, faded by calendar days.
WITH loads AS (
    SELECT rider_id, date, (time_zone_1 + 2 * time_zone_2 + 3 * time_zone_3 + 4 * time_zone_4 + 5 * time_zone_5) / 60 AS load FROM $zones_by_rider_day
)
SELECT t.rider_id, t.date, any_value(t.load) AS load,
       sum(e.load / 42 * pow(41 / 42, date_diff('day', e.date, t.date))) AS fitness,
       sum(e.load / 7 * pow(6 / 7, date_diff('day', e.date, t.date))) AS fatigue
FROM loads t JOIN loads e ON e.rider_id = t.rider_id AND e.date <= t.date GROUP BY t.rider_id, t.date
