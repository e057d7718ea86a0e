-- Every reading with the display label of its sensor, by time and sensor.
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
SELECT r.last_updated AS datetime_utc, r.value, r.latitude, r.longitude, r.sensor_id AS sensors_id,
       r.location_id AS locations_id, se.pollutant
FROM readings r LEFT JOIN sensors se ON se.sensor_id = r.sensor_id
ORDER BY datetime_utc NULLS LAST, sensors_id NULLS LAST
