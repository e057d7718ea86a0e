-- Stored mart with the readings of 10 to 16 March 2026 replaced by the earliest landed one of each key.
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
), mart AS (
    SELECT run_date, location_id, location_name, city, country, parameter, value, unit,
           make_timestamp(epoch_us(last_updated)) AS last_updated, reading_date
    FROM mart_readings
), batch AS (
    SELECT DATE '2026-06-01' AS run_date, location_id, location_name, city, country,
           parameter, value, unit, last_updated, CAST(last_updated AS DATE) AS reading_date,
           sensor_id, snapshot_name, landed_at, position
    FROM staged
), deduped AS (
    SELECT * FROM batch
    WHERE location_id IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id, parameter, last_updated,
                     CASE WHEN parameter IS NULL THEN sensor_id END
        ORDER BY landed_at, snapshot_name, position) = 1
)
SELECT * FROM mart
WHERE last_updated IS NULL OR CAST(last_updated AS DATE) NOT BETWEEN DATE '2026-03-10' AND DATE '2026-03-16'
UNION ALL
SELECT run_date, location_id, location_name, city, country, parameter, value, unit, last_updated, reading_date
FROM deduped
WHERE reading_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-16'
