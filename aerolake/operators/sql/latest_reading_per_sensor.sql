-- Latest reading of each sensor: greatest time, ties to the earliest arrival.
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
SELECT r.sensor_id AS sensors_id, r.location_id AS locations_id, se.pollutant,
       r.last_updated AS datetime_utc, r.value
FROM readings r LEFT JOIN sensors se ON se.sensor_id = r.sensor_id
WHERE r.sensor_id IS NOT NULL AND r.last_updated IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.sensor_id
                           ORDER BY r.last_updated DESC, r.landed_at, r.snapshot_name, r.position) = 1
