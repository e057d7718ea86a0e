-- Readings beyond 1.5 interquartile ranges from their pollutant's Hazen quartiles.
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
), labelled AS (
    SELECT r.last_updated AS datetime_utc, r.value, r.sensor_id AS sensors_id,
           r.location_id AS locations_id, se.pollutant, r.snapshot_name
    FROM readings r LEFT JOIN sensors se ON se.sensor_id = r.sensor_id
), box_values AS (
    SELECT * FROM labelled
    WHERE pollutant IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY pollutant ORDER BY value) AS rk,
           count(*) OVER (PARTITION BY pollutant) AS n
    FROM box_values
), ranks AS (
    SELECT pollutant, any_value(n) AS n,
           least(greatest(any_value(n) * 0.25 + 0.5, 1), any_value(n)) AS r1,
           least(greatest(any_value(n) * 0.50 + 0.5, 1), any_value(n)) AS r2,
           least(greatest(any_value(n) * 0.75 + 0.5, 1), any_value(n)) AS r3
    FROM ranked GROUP BY pollutant
), at_ranks AS (
    SELECT k.pollutant, k.n, min(x.value) AS min_value, max(x.value) AS max_value,
           max(CASE WHEN x.rk = floor(k.r1) THEN x.value END) AS l1, max(CASE WHEN x.rk = ceil(k.r1) THEN x.value END) AS h1, k.r1 - floor(k.r1) AS f1,
           max(CASE WHEN x.rk = floor(k.r2) THEN x.value END) AS l2, max(CASE WHEN x.rk = ceil(k.r2) THEN x.value END) AS h2, k.r2 - floor(k.r2) AS f2,
           max(CASE WHEN x.rk = floor(k.r3) THEN x.value END) AS l3, max(CASE WHEN x.rk = ceil(k.r3) THEN x.value END) AS h3, k.r3 - floor(k.r3) AS f3
    FROM ranks k JOIN ranked x USING (pollutant)
    GROUP BY k.pollutant, k.n, k.r1, k.r2, k.r3
), quartiles AS (
    SELECT pollutant, n, min_value, l1 + f1 * (h1 - l1) AS q1, l2 + f2 * (h2 - l2) AS median,
           l3 + f3 * (h3 - l3) AS q3, max_value
    FROM at_ranks
), fences AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS fence_lo, q3 + 1.5 * (q3 - q1) AS fence_hi FROM quartiles
)
SELECT v.pollutant, v.sensors_id, v.locations_id, v.datetime_utc, v.value
FROM box_values v JOIN fences f USING (pollutant)
WHERE v.value < f.fence_lo OR v.value > f.fence_hi
