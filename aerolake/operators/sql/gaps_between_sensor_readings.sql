-- Gaps of over 24 hours between readings of a sensor, and whether its station was silent too.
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
), times AS (
    SELECT DISTINCT r.sensor_id, r.last_updated, se.location_id, se.parameter
    FROM readings r LEFT JOIN sensors se ON se.sensor_id = r.sensor_id
    WHERE r.sensor_id IS NOT NULL AND r.last_updated IS NOT NULL AND r.value IS NOT NULL
), gaps AS (
    SELECT sensor_id, location_id, parameter, last_updated AS last_before,
           lead(last_updated) OVER (PARTITION BY sensor_id ORDER BY last_updated) AS first_after
    FROM times
)
SELECT sensor_id, location_id, parameter, last_before, first_after,
       date_diff('microsecond', last_before, first_after) / 3600000000.0 AS hours,
       CASE WHEN location_id IS NOT NULL THEN NOT EXISTS (
           SELECT 1 FROM times t
           WHERE t.location_id = gaps.location_id AND t.last_updated > last_before AND t.last_updated < first_after)
       END AS whole_station
FROM gaps
WHERE first_after > last_before + INTERVAL 24 HOUR
