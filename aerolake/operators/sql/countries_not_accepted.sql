-- Distinct staged countries outside the accepted list.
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
), staged AS (
    SELECT r.location_id, st.location_name, st.city, st.country, r.latitude, r.longitude,
           r.sensor_id, se.parameter, r.value, se.unit, r.last_updated,
           r.snapshot_name, r.landed_at, r.position
    FROM readings r
    LEFT JOIN sensors se ON se.sensor_id = r.sensor_id
    LEFT JOIN stations st ON st.location_id = r.location_id
)
SELECT country, count(*) AS n_rows FROM staged
WHERE country IS NOT NULL AND country NOT IN ('GR') GROUP BY country
