-- Staged, rejected, skipped and appended row counts of one incremental load.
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
)
SELECT DATE '2026-06-01' AS run_date, count(*) AS staged,
       count(*) FILTER (WHERE location_id IS NULL OR last_updated IS NULL) AS rejected,
       count(*) FILTER (WHERE location_id IS NOT NULL AND last_updated IS NOT NULL AND NOT (NOT EXISTS (
    SELECT 1 FROM mart m
    WHERE m.location_id = b.location_id AND m.last_updated = b.last_updated
      AND (m.parameter = b.parameter OR m.parameter IS NULL OR b.parameter IS NULL)))) AS skipped,
       count(*) FILTER (WHERE location_id IS NOT NULL AND last_updated IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM mart m
    WHERE m.location_id = b.location_id AND m.last_updated = b.last_updated
      AND (m.parameter = b.parameter OR m.parameter IS NULL OR b.parameter IS NULL))) AS appended
FROM batch b
