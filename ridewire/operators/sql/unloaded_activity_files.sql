-- Completed activity files whose (rider, name) is not in the raw sample table.
SELECT c.rider_id, c.file_name, c.path FROM $completed_activity_files c
WHERE NOT EXISTS (SELECT 1 FROM ride_samples s WHERE s.rider_id = c.rider_id AND s.file_name = c.file_name)
