-- Enriched samples of one local date, every rider.
SELECT * FROM $augmented_samples WHERE date = $day
