-- Hourly mean, min and max per station and parameter over one reading per key.
WITH elements AS (
    SELECT snapshot_name, landed_at, unnest(results) AS e,
           unnest(generate_series(0, len(results) - 1)) AS position
    FROM snapshots
), readings AS (
    SELECT snapshot_name, landed_at, position, e.locationsId AS location_id,
           e.sensorsId AS sensor_id, e.value AS value,
           try_strptime(e.datetime.utc, '%Y-%m-%dT%H:%M:%SZ') AS last_updated
    FROM elements
), firsts AS (
    SELECT r.location_id, r.sensor_id, se.parameter, r.value, r.last_updated
    FROM readings r LEFT JOIN sensors se ON se.sensor_id = r.sensor_id
    WHERE r.location_id IS NOT NULL AND r.last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY r.location_id, se.parameter, r.last_updated,
                     CASE WHEN se.parameter IS NULL THEN r.sensor_id END
        ORDER BY r.landed_at, r.snapshot_name, r.position) = 1
)
SELECT location_id, parameter, date_trunc('hour', last_updated) AS hour, count(*) AS n,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM firsts
WHERE parameter IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
GROUP BY ALL
