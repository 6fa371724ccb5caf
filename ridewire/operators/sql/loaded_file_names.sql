-- Distinct (rider, file name) in the raw sample table.
SELECT DISTINCT rider_id, file_name FROM ride_samples WHERE file_name IS NOT NULL
