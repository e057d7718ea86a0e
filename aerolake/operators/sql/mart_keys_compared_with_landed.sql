-- Per day, reading keys that documents and mart have alone, in common, or with other values.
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
), landed AS (
    SELECT DISTINCT location_id, parameter, last_updated, value FROM staged
    WHERE location_id IS NOT NULL AND last_updated IS NOT NULL
), stored AS (
    SELECT location_id, parameter, make_timestamp(epoch_us(last_updated)) AS last_updated, value FROM mart_readings
    WHERE location_id IS NOT NULL AND last_updated IS NOT NULL
), keys AS (
    SELECT location_id, parameter, last_updated FROM landed
    UNION
    SELECT location_id, parameter, last_updated FROM stored
), judged AS (
    SELECT k.last_updated,
           EXISTS (SELECT 1 FROM landed l WHERE l.location_id = k.location_id AND l.last_updated = k.last_updated
                   AND l.parameter IS NOT DISTINCT FROM k.parameter) AS is_landed,
           (SELECT count(*) FROM stored s WHERE s.location_id = k.location_id AND s.last_updated = k.last_updated
            AND s.parameter IS NOT DISTINCT FROM k.parameter) AS copies,
           EXISTS (SELECT 1 FROM stored s
                   LEFT JOIN landed l ON l.location_id = s.location_id AND l.last_updated = s.last_updated
                        AND l.parameter IS NOT DISTINCT FROM s.parameter AND l.value IS NOT DISTINCT FROM s.value
                   WHERE s.location_id = k.location_id AND s.last_updated = k.last_updated
                     AND s.parameter IS NOT DISTINCT FROM k.parameter AND l.location_id IS NULL) AS differs
    FROM keys k
)
SELECT CAST(last_updated AS DATE) AS reading_date,
       count(*) FILTER (copies = 0) AS missing,
       count(*) FILTER (NOT is_landed) AS orphaned,
       count(*) FILTER (copies > 0 AND is_landed AND differs) AS changed,
       count(*) FILTER (copies > 0 AND is_landed AND NOT differs) AS same,
       count(*) FILTER (copies > 1) AS repeated
FROM judged
GROUP BY ALL
