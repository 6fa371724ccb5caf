-- Per loaded file: sample count, distinct and null timestamps, time range.
SELECT rider_id, file_name,
       CAST(count(*) AS BIGINT) AS samples,
       CAST(count(DISTINCT "timestamp") AS BIGINT) AS distinct_timestamps,
       CAST(count_if("timestamp" IS NULL) AS BIGINT) AS null_timestamps,
       min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp
FROM ride_samples WHERE file_name IS NOT NULL
GROUP BY rider_id, file_name
