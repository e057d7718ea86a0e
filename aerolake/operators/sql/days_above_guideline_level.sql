-- Days whose mean is above the guideline level, gases converted to µg/m³.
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
), limits(parameter, level, per_ppb) AS (
    VALUES ('PM2.5', 15.0::DOUBLE, NULL::DOUBLE), ('PM10', 45, NULL), ('NO2', 25, 1.91), ('SO2', 40, 2.66), ('CO', 4000, 1.16)
), converted AS (
    SELECT location_id, parameter, level, CAST(last_updated AS DATE) AS day,
           value * CASE unit WHEN 'µg/m³' THEN 1 WHEN 'ppb' THEN per_ppb WHEN 'ppm' THEN per_ppb * 1000 END AS amount
    FROM used JOIN limits USING (parameter)
), days AS (
    SELECT location_id, parameter, level, day, avg(amount) AS mean
    FROM converted
    WHERE amount IS NOT NULL
    GROUP BY ALL
)
SELECT location_id, parameter, count(*) AS days, count(*) FILTER (WHERE mean > level + 0.000001) AS exceeded,
       max(mean) AS highest_mean
FROM days
GROUP BY location_id, parameter
