-- Day page labels per rider.
WITH m AS ($session_figures_on_day),
z AS (
    SELECT rider_id,
           max(CASE WHEN zone_name = 'Zone 1' THEN percentage END) AS z1,
           max(CASE WHEN zone_name = 'Zone 2' THEN percentage END) AS z2,
           max(CASE WHEN zone_name = 'Zone 3' THEN percentage END) AS z3,
           max(CASE WHEN zone_name = 'Zone 4' THEN percentage END) AS z4,
           max(CASE WHEN zone_name = 'Zone 5' THEN percentage END) AS z5
    FROM $zone_shares_on_day GROUP BY rider_id
)
SELECT m.rider_id,
       printf('%.1f', distance_km) || ' km' AS distance,
       CASE WHEN duration IS NOT NULL THEN printf('%02d:%02d:%02d', duration // 3600, (duration % 3600) // 60, duration % 60) END AS duration,
       CAST(CAST(avg_heart_rate AS BIGINT) AS VARCHAR) || ' bpm' AS avg_heart_rate,
       CAST(CAST(max_heart_rate AS BIGINT) AS VARCHAR) || ' bpm' AS max_heart_rate,
       CAST(CAST(avg_power AS BIGINT) AS VARCHAR) || ' W' AS avg_power,
       CAST(CAST(max_power AS BIGINT) AS VARCHAR) || ' W' AS max_power,
       printf('%.1f', avg_speed) || ' km/h' AS avg_speed,
       printf('%.1f', max_speed) || ' km/h' AS max_speed,
       CAST(CAST(avg_cadence AS BIGINT) AS VARCHAR) || ' rpm' AS avg_cadence,
       CAST(CAST(max_cadence AS BIGINT) AS VARCHAR) || ' rpm' AS max_cadence,
       printf('%.1f', z1 * 100) || '%' AS zone_1,
       printf('%.1f', z2 * 100) || '%' AS zone_2,
       printf('%.1f', z3 * 100) || '%' AS zone_3,
       printf('%.1f', z4 * 100) || '%' AS zone_4,
       printf('%.1f', z5 * 100) || '%' AS zone_5
FROM m LEFT JOIN z ON m.rider_id = z.rider_id
