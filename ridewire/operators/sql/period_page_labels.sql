-- Period page labels per rider.
WITH t AS ($training_totals_in_year), p AS ($performance_in_year),
z AS (
    SELECT rider_id,
           max(CASE WHEN zone_name = 'Zone 1' THEN percentage END) AS z1,
           max(CASE WHEN zone_name = 'Zone 2' THEN percentage END) AS z2,
           max(CASE WHEN zone_name = 'Zone 3' THEN percentage END) AS z3,
           max(CASE WHEN zone_name = 'Zone 4' THEN percentage END) AS z4,
           max(CASE WHEN zone_name = 'Zone 5' THEN percentage END) AS z5
    FROM $zone_shares_in_year GROUP BY rider_id
)
SELECT t.rider_id,
       format('{:,d}', total_sessions) AS sessions,
       format('{:,.1f}', total_distance_km) || ' km' AS total_distance,
       printf('%.1f', avg_distance_km) || ' km' AS avg_distance,
       CASE WHEN avg_duration_seconds IS NOT NULL THEN printf('%02d:%02d:%02d',
            CAST(floor(avg_duration_seconds) AS BIGINT) // 3600,
            (CAST(floor(avg_duration_seconds) AS BIGINT) % 3600) // 60,
            CAST(floor(avg_duration_seconds) AS BIGINT) % 60) END AS avg_duration,
       CAST(CAST(avg_heart_rate AS BIGINT) AS VARCHAR) || ' bpm' AS avg_heart_rate,
       CAST(CAST(max_heart_rate AS BIGINT) AS VARCHAR) || ' bpm' AS max_heart_rate,
       CAST(CAST(avg_power AS BIGINT) AS VARCHAR) || ' W' AS avg_power,
       CAST(CAST(max_power AS BIGINT) AS VARCHAR) || ' W' AS max_power,
       printf('%.1f', avg_speed) || ' km/h' AS avg_speed,
       printf('%.1f', max_speed) || ' km/h' AS max_speed,
       CAST(CAST(avg_cadence AS BIGINT) AS VARCHAR) || ' rpm' AS avg_cadence,
       CAST(CAST(max_cadence AS BIGINT) AS VARCHAR) || ' rpm' AS max_cadence,
       printf('%.1f', z1) || '%' AS zone_1,
       printf('%.1f', z2) || '%' AS zone_2,
       printf('%.1f', z3) || '%' AS zone_3,
       printf('%.1f', z4) || '%' AS zone_4,
       printf('%.1f', z5) || '%' AS zone_5
FROM t LEFT JOIN p ON t.rider_id = p.rider_id LEFT JOIN z ON t.rider_id = z.rider_id
