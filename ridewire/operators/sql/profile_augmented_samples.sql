-- Enriched samples in each rider's profile time zone (New York when unknown), with birth year.
SELECT s.rider_id,
       s.file_name,
       timezone(coalesce(r.time_zone, 'America/New_York'), s."timestamp") AS local_timestamp,
       CAST(timezone(coalesce(r.time_zone, 'America/New_York'), s."timestamp") AS DATE) AS date,
       strftime(timezone(coalesce(r.time_zone, 'America/New_York'), s."timestamp"), '%H:%M:%S') AS time,
       s.heart_rate, s.power, s.cadence,
       coalesce(s.speed, s.enhanced_speed) AS speed_ms,
       3.6 * coalesce(s.speed, s.enhanced_speed) AS speed_kmh,
       coalesce(year(r.birth_date), 1994) AS birth_year
FROM ride_samples s LEFT JOIN riders r ON s.rider_id = r.rider_id
