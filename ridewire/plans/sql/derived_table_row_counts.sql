-- Rows of the three derived tables after a full rebuild.
SELECT 'augmented_data' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM $augmented_samples
UNION ALL
SELECT 'training', CAST(count(*) AS BIGINT) FROM $training_by_rider_day
UNION ALL
SELECT 'zone', CAST(count(*) AS BIGINT) FROM $zones_by_rider_day
