-- The report day of the day queries: the most recent local training date.
SELECT max(date) FROM $augmented_samples
