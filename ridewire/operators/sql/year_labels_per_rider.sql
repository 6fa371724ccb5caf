-- Period selector labels: 'All Years' at position 0, then years newest first.
SELECT DISTINCT rider_id, CAST(0 AS INTEGER) AS position, 'All Years' AS label FROM ride_samples
UNION ALL
SELECT rider_id,
       CAST(row_number() OVER (PARTITION BY rider_id ORDER BY year DESC) AS INTEGER) AS position,
       CAST(year AS VARCHAR) AS label
FROM (SELECT DISTINCT rider_id, year(date) AS year FROM $augmented_samples WHERE date IS NOT NULL)
