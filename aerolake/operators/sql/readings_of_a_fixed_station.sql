-- Every reading under the names of one fixed station, with its six sensors decoded.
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
)
SELECT location_id, 'Veltmoor Kerbside 3' AS location_name, 'Veltmoor' AS city, 'GR' AS country, latitude, longitude,
       sensor_id,
       CASE sensor_id WHEN 90000100 THEN 'CO' WHEN 90000101 THEN 'NO2' WHEN 90000102 THEN 'O3'
                      WHEN 90000103 THEN 'PM10' WHEN 90000104 THEN 'PM2.5' WHEN 90000105 THEN 'SO2' END AS parameter,
       value, 'µg/m³' AS unit, last_updated
FROM readings
