-- Flat readings with station names, sensor parameter, display label and unit.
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
SELECT r.location_id, r.sensor_id, r.value, r.latitude, r.longitude, r.last_updated,
       st.location_name, st.city, st.country, se.parameter, se.pollutant, se.unit
FROM readings r
LEFT JOIN stations st ON st.location_id = r.location_id
LEFT JOIN sensors se ON se.sensor_id = r.sensor_id
