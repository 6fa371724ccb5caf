-- Training mart rows of one local calendar year.
SELECT * FROM $training_by_rider_day WHERE year(date) = $year
