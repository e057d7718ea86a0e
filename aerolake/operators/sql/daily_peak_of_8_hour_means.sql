-- Highest mean of 8 hours per station, pollutant and day, from at least six values in range.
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
    SELECT location_id, sensor_id, parameter, value, last_updated
    FROM staged
    WHERE location_id IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id, parameter, last_updated,
                     CASE WHEN parameter IS NULL THEN sensor_id END
        ORDER BY landed_at, snapshot_name, position) = 1
), used AS (
    SELECT * FROM firsts WHERE parameter IS NOT NULL AND value BETWEEN 0 AND 5000 AND NOT isnan(value)
), means AS (
    SELECT a.location_id, a.parameter, a.last_updated, avg(b.value) AS mean, count(*) AS n
    FROM used a JOIN used b
      ON b.location_id = a.location_id AND b.parameter = a.parameter
     AND b.last_updated > a.last_updated - INTERVAL 8 HOUR AND b.last_updated <= a.last_updated
    GROUP BY ALL
)
SELECT location_id, parameter, CAST(last_updated AS DATE) AS day, max(mean) AS peak_mean, count(*) AS n_means
FROM means
WHERE n >= 6
GROUP BY ALL
