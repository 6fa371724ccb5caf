-- Distinct training dates per rider, newest first.
SELECT DISTINCT rider_id, date FROM $augmented_samples WHERE date IS NOT NULL
ORDER BY rider_id, date DESC
