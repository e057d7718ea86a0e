-- Stations whose last reading before 2026-05-30 00:00 is over 3 hours old, or missing.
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
), lasts AS (
    SELECT location_id, max(last_updated) FILTER (WHERE last_updated <= TIMESTAMP '2026-05-30 00:00:00') AS last_reading
    FROM readings
    WHERE location_id IS NOT NULL
    GROUP BY location_id
)
SELECT coalesce(st.location_id, l.location_id) AS location_id, st.location_name, st.city, l.last_reading,
       date_diff('microsecond', l.last_reading, TIMESTAMP '2026-05-30 00:00:00') / 3600000000.0 AS age_hours
FROM stations st FULL JOIN lasts l ON l.location_id = st.location_id
WHERE l.last_reading IS NULL OR l.last_reading < TIMESTAMP '2026-05-29 21:00:00'
