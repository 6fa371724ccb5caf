-- Rows breaking the eight declared not-null rules of the derived tables.
WITH a AS ($augmented_samples), t AS ($training_by_rider_day), z AS ($zones_by_rider_day)
SELECT 'augmented_data' AS table_name, 'file_name' AS column_name, CAST(count_if(file_name IS NULL) AS BIGINT) AS failures FROM a
UNION ALL SELECT 'augmented_data', 'local_timestamp', CAST(count_if(local_timestamp IS NULL) AS BIGINT) FROM a
UNION ALL SELECT 'augmented_data', 'date', CAST(count_if(date IS NULL) AS BIGINT) FROM a
UNION ALL SELECT 'augmented_data', 'time', CAST(count_if(time IS NULL) AS BIGINT) FROM a
UNION ALL SELECT 'training', 'date', CAST(count_if(date IS NULL) AS BIGINT) FROM t
UNION ALL SELECT 'training', 'start_time', CAST(count_if(start_time IS NULL) AS BIGINT) FROM t
UNION ALL SELECT 'training', 'end_time', CAST(count_if(end_time IS NULL) AS BIGINT) FROM t
UNION ALL SELECT 'zone', 'date', CAST(count_if(date IS NULL) AS BIGINT) FROM z
