-- Pairs of PM2.5 and PM10 values of one moment, and how often the first is greater.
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
), firsts AS (
    SELECT location_id, parameter, value, unit, last_updated
    FROM staged
    WHERE location_id IS NOT NULL AND last_updated IS NOT NULL AND parameter IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, parameter, last_updated
                               ORDER BY landed_at, snapshot_name, position) = 1
), used AS (
    SELECT * FROM firsts WHERE value BETWEEN 0 AND 5000 AND NOT isnan(value)
)
SELECT a.location_id, any_value(st.location_name) AS location_name, count(*) AS pairs,
       count(*) FILTER (WHERE a.value > b.value) AS conflicts,
       count(*) FILTER (WHERE a.value > b.value) / count(*) AS share
FROM used a
JOIN used b ON b.location_id = a.location_id AND b.last_updated = a.last_updated
           AND b.unit IS NOT DISTINCT FROM a.unit
LEFT JOIN stations st ON st.location_id = a.location_id
WHERE a.parameter = 'PM2.5' AND b.parameter = 'PM10'
GROUP BY a.location_id
