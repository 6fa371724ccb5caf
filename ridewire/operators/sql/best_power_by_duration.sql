-- Best mean power of each rider over windows that start and end with a power value.
WITH by_second AS (
    SELECT rider_id, CAST(epoch(timestamp) AS BIGINT) AS second, max(power) AS power
    FROM ride_samples WHERE timestamp IS NOT NULL AND power IS NOT NULL GROUP BY ALL
),
summed AS (SELECT *, sum(power) OVER (PARTITION BY rider_id ORDER BY second) AS total FROM by_second),
windows AS (
    SELECT f.rider_id, d.seconds, f.second, (l.total - f.total + f.power) / d.seconds AS mean_power
    FROM summed f, (VALUES (5), (60), (300), (1200), (3600)) d(seconds), summed l
    WHERE l.rider_id = f.rider_id AND l.second = f.second + d.seconds - 1
)
SELECT rider_id, seconds, mean_power AS best_power, to_timestamp(second) AS start_timestamp FROM windows
QUALIFY row_number() OVER (PARTITION BY rider_id, seconds ORDER BY mean_power DESC, second) = 1
