-- Failures of the corrected checks on deduplicated staged readings.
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
    SELECT *
    FROM staged
    WHERE location_id IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id, parameter, last_updated,
                     CASE WHEN parameter IS NULL THEN sensor_id END
        ORDER BY landed_at, snapshot_name, position) = 1
), results AS (
    SELECT 'unique_mart_key' AS check_name, count(*) AS failures
    FROM (SELECT 1 FROM firsts WHERE parameter IS NOT NULL
          GROUP BY location_id, parameter, last_updated HAVING count(*) > 1)
    UNION ALL SELECT 'not_null_location_id', count(*) FROM firsts WHERE location_id IS NULL
    UNION ALL SELECT 'not_null_location_name', count(*) FROM firsts WHERE location_name IS NULL
    UNION ALL SELECT 'not_null_city', count(*) FROM firsts WHERE city IS NULL
    UNION ALL SELECT 'not_null_country', count(*) FROM firsts WHERE country IS NULL
    UNION ALL SELECT 'not_null_parameter', count(*) FROM firsts WHERE parameter IS NULL
    UNION ALL SELECT 'not_null_unit', count(*) FROM firsts WHERE unit IS NULL
    UNION ALL SELECT 'not_null_last_updated', count(*) FROM firsts WHERE last_updated IS NULL
    UNION ALL SELECT 'between_value', count(*) FROM firsts WHERE isnan(value) OR value NOT BETWEEN 0 AND 5000
    UNION ALL SELECT 'accepted_values_country', count(DISTINCT country) FROM firsts WHERE country <> 'GR'
    UNION ALL SELECT 'accepted_values_parameter_normalized', count(DISTINCT parameter) FROM firsts
    WHERE replace(lower(parameter), '.', '') NOT IN ('pm25', 'pm10', 'o3', 'no2', 'so2', 'co')
)
SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM results
