-- Heart-rate samples as fractions of the age-predicted maximum (birth year 1994).
SELECT
    rider_id,
    date,
    heart_rate / (220 - (year(date) - 1994)) AS percent_of_max_hr
FROM $augmented_samples
WHERE heart_rate IS NOT NULL AND date IS NOT NULL
