-- One day's zone shares per rider as five rows, 0-1 at 4 places.
UNPIVOT (
    SELECT rider_id,
           ((20000 * time_zone_1 + n) // (2 * n)) / 10000 AS "Zone 1",
           ((20000 * time_zone_2 + n) // (2 * n)) / 10000 AS "Zone 2",
           ((20000 * time_zone_3 + n) // (2 * n)) / 10000 AS "Zone 3",
           ((20000 * time_zone_4 + n) // (2 * n)) / 10000 AS "Zone 4",
           ((20000 * time_zone_5 + n) // (2 * n)) / 10000 AS "Zone 5"
    FROM (SELECT *, time_zone_1 + time_zone_2 + time_zone_3 + time_zone_4 + time_zone_5 AS n FROM $zones_by_rider_day) WHERE date = $day
) ON "Zone 1", "Zone 2", "Zone 3", "Zone 4", "Zone 5" INTO NAME zone_name VALUE percentage
