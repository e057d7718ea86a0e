-- Each value that a reading had, from the landing that brought it to the next change.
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
), known AS (
    SELECT sensor_id, last_updated, landed_at, value
    FROM readings
    WHERE sensor_id IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, last_updated, landed_at
                               ORDER BY snapshot_name DESC, position DESC) = 1
), changes AS (
    SELECT *
    FROM known
    WINDOW key AS (PARTITION BY sensor_id, last_updated ORDER BY landed_at)
    QUALIFY row_number() OVER key = 1 OR value IS DISTINCT FROM lag(value) OVER key
)
SELECT sensor_id, last_updated, row_number() OVER key AS version, value, landed_at AS valid_from,
       lead(landed_at) OVER key AS valid_to
FROM changes
WINDOW key AS (PARTITION BY sensor_id, last_updated ORDER BY landed_at)
