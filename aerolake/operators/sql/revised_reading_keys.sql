-- Sensor and time pairs reported with two or more distinct values.
WITH elements AS (
    SELECT snapshot_name, landed_at, unnest(results) AS e,
           unnest(generate_series(0, len(results) - 1)) AS position
    FROM snapshots
), readings AS (
    SELECT snapshot_name, landed_at, CAST(position AS INTEGER) AS position,
           e.locationsId AS location_id, e.sensorsId AS sensor_id, e.value AS value,
           e.coordinates.latitude AS latitude, e.coordinates.longitude AS longitude,
           try_strptime(e.datetime.utc, '%Y-%m-%dT%H:%M:%SZ') AS last_updated
    FROM elements
)
SELECT sensor_id, last_updated, count(DISTINCT value) AS n_values,
       arg_min(value, (landed_at, snapshot_name, position)) FILTER (WHERE value IS NOT NULL) AS first_value,
       arg_max(value, (landed_at, snapshot_name, position)) FILTER (WHERE value IS NOT NULL) AS last_value
FROM readings
WHERE sensor_id IS NOT NULL AND last_updated IS NOT NULL
GROUP BY sensor_id, last_updated
HAVING count(DISTINCT value) >= 2
