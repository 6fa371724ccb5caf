-- Repeated non-null values of the per-rider unique columns, with their counts.
SELECT 'augmented_data' AS table_name, rider_id, strftime(local_timestamp, '%Y-%m-%d %H:%M:%S') AS value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM $augmented_samples WHERE local_timestamp IS NOT NULL
GROUP BY rider_id, local_timestamp HAVING count(*) > 1
UNION ALL
SELECT 'training', rider_id, strftime(date, '%Y-%m-%d'), CAST(count(*) AS BIGINT)
FROM $training_by_rider_day WHERE date IS NOT NULL GROUP BY rider_id, date HAVING count(*) > 1
UNION ALL
SELECT 'zone', rider_id, strftime(date, '%Y-%m-%d'), CAST(count(*) AS BIGINT)
FROM $zones_by_rider_day WHERE date IS NOT NULL GROUP BY rider_id, date HAVING count(*) > 1
