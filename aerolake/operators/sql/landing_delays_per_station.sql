-- Seconds from each reading to its landing; percentiles are delays that occur.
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
), delays AS (
    SELECT location_id, epoch_us(landed_at) - epoch_us(last_updated) AS delay
    FROM readings
    WHERE location_id IS NOT NULL AND last_updated IS NOT NULL
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY location_id) AS n,
           row_number() OVER (PARTITION BY location_id ORDER BY delay) AS place
    FROM delays
)
SELECT location_id, count(*) AS readings, min(delay) / 1e6 AS min_delay,
       min(delay) FILTER (WHERE place * 100 >= n * 50) / 1e6 AS median_delay,
       min(delay) FILTER (WHERE place * 100 >= n * 95) / 1e6 AS p95_delay,
       min(delay) FILTER (WHERE place * 100 >= n * 99) / 1e6 AS p99_delay,
       max(delay) / 1e6 AS max_delay
FROM ranked
GROUP BY location_id
