-- Enriched samples: New York wall clock, local date and time of day, unified speed.
SELECT
    rider_id,
    file_name,
    timezone('America/New_York', "timestamp") AS local_timestamp,
    CAST(timezone('America/New_York', "timestamp") AS DATE) AS date,
    strftime(timezone('America/New_York', "timestamp"), '%H:%M:%S') AS time,
    heart_rate,
    power,
    cadence,
    coalesce(speed, enhanced_speed) AS speed_ms,
    3.6 * coalesce(speed, enhanced_speed) AS speed_kmh
FROM ride_samples
