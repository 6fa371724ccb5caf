-- Samples that differ in more than the file name, and all those without a timestamp.
SELECT rider_id, min(file_name) AS file_name, timestamp, heart_rate, power, cadence, speed, enhanced_speed
FROM ride_samples WHERE timestamp IS NOT NULL GROUP BY ALL
UNION ALL SELECT * FROM ride_samples WHERE timestamp IS NULL
