-- Distinct training years per rider, newest first.
SELECT DISTINCT rider_id, CAST(year(date) AS INTEGER) AS year FROM $augmented_samples WHERE date IS NOT NULL
ORDER BY rider_id, year DESC
