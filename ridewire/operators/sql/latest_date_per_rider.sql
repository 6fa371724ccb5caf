-- Most recent training date per rider.
SELECT rider_id, max(date) AS date FROM $augmented_samples WHERE date IS NOT NULL GROUP BY rider_id
