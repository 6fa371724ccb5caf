-- Loaded files whose sample multisets equal another file's of the same rider.
WITH f AS (
    SELECT rider_id, file_name,
           list(("timestamp", heart_rate, power, cadence, speed, enhanced_speed)
                ORDER BY "timestamp" NULLS FIRST, heart_rate NULLS FIRST, power NULLS FIRST,
                         cadence NULLS FIRST, speed NULLS FIRST, enhanced_speed NULLS FIRST) AS content
    FROM ride_samples WHERE file_name IS NOT NULL
    GROUP BY rider_id, file_name
),
g AS (
    SELECT rider_id, file_name,
           count(*) OVER (PARTITION BY rider_id, content) AS copies,
           min(file_name) OVER (PARTITION BY rider_id, content) AS group_file
    FROM f
)
SELECT rider_id, file_name, CAST(copies AS BIGINT) AS copies, group_file FROM g WHERE copies >= 2
