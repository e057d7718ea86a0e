-- NULL count and status of each declared not-null staged column.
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
), counts AS (
    SELECT count(*) FILTER (WHERE location_id IS NULL) AS location_id,
           count(*) FILTER (WHERE location_name IS NULL) AS location_name,
           count(*) FILTER (WHERE city IS NULL) AS city,
           count(*) FILTER (WHERE country IS NULL) AS country,
           count(*) FILTER (WHERE parameter IS NULL) AS parameter,
           count(*) FILTER (WHERE unit IS NULL) AS unit,
           count(*) FILTER (WHERE last_updated IS NULL) AS last_updated
    FROM staged
)
SELECT column_name, null_rows, CASE WHEN null_rows = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (UNPIVOT counts ON location_id, location_name, city, country, parameter, unit, last_updated
      INTO NAME column_name VALUE null_rows)
