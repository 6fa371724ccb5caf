-- Daily training mart: one row per rider and local date.
SELECT
    rider_id,
    date,
    strftime(min(local_timestamp), '%H:%M:%S') AS start_time,
    strftime(max(local_timestamp), '%H:%M:%S') AS end_time,
    CAST(date_diff('second', min(local_timestamp), max(local_timestamp)) AS BIGINT) AS duration,
    round(sum(speed_ms) / 1000 * 10) / 10 AS distance_km,
    round(avg(speed_kmh) * 10) / 10 AS avg_speed_kmh,
    round(avg(power)) AS avg_power,
    round(avg(heart_rate)) AS avg_heart_rate,
    round(avg(cadence)) AS avg_cadence,
    CAST(max(heart_rate) AS DOUBLE) AS max_heart_rate,
    CAST(max(power) AS DOUBLE) AS max_power,
    CAST(max(cadence) AS DOUBLE) AS max_cadence,
    round(max(speed_kmh) * 10) / 10 AS max_speed_kmh
FROM $augmented_samples
GROUP BY rider_id, date
