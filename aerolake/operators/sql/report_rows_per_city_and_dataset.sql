-- Rows of each report dataset for two cities, one of them without snapshots.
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
), cities(slug) AS (
    VALUES ('veltmoor'), ('nowhereton')
), labelled AS (
    SELECT c.slug, r.sensor_id, r.value, r.last_updated, se.pollutant
    FROM cities c
    JOIN readings r ON starts_with(r.snapshot_name, 'aq_snapshot_' || c.slug || '_')
    LEFT JOIN sensors se ON se.sensor_id = r.sensor_id
), counts AS (
    SELECT c.slug, count(l.slug) AS readings, count(l.pollutant) AS time_series,
           count(DISTINCT l.pollutant) FILTER (WHERE l.value IS NOT NULL AND NOT isnan(l.value)) AS box_plot,
           count(DISTINCT l.sensor_id) FILTER (WHERE l.pollutant IS NOT NULL AND l.last_updated IS NOT NULL) AS latest_values
    FROM cities c LEFT JOIN labelled l ON l.slug = c.slug
    GROUP BY c.slug
)
SELECT slug, dataset, n_rows, CASE WHEN readings > 0 THEN 'ok' ELSE 'no_data' END AS status
FROM (SELECT slug, readings, unnest(['time_series', 'box_plot', 'latest_values']) AS dataset,
             unnest([time_series, box_plot, latest_values]) AS n_rows
      FROM counts)
