-- Station and sensor ids that are NULL or repeated.
SELECT 'stations' AS dimension, location_id AS key_value, count(*) AS n_rows
FROM stations
GROUP BY location_id
HAVING location_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'sensors', sensor_id, count(*)
FROM sensors
GROUP BY sensor_id
HAVING sensor_id IS NULL OR count(*) > 1
