-- Stored stations with missing coordinates filled in, and reported stations that a search names.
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
), places AS (
    SELECT location_id, latitude, longitude
    FROM readings
    WHERE location_id IS NOT NULL AND last_updated IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id
                               ORDER BY last_updated DESC, landed_at DESC, snapshot_name DESC, position DESC) = 1
), searches AS (
    SELECT lookup_id, requested_at, trim(city) AS city, CAST(body AS JSON) AS body
    FROM city_lookups
    WHERE http_status = 200 AND json_valid(body)
), matches AS (
    SELECT lookup_id, requested_at, city, unnest(CAST(body->'results' AS JSON[])) AS match,
           unnest(generate_series(1, CAST(json_array_length(body, '$.results') AS BIGINT))) AS place
    FROM searches
), named AS (
    SELECT coalesce(TRY_CAST(match->>'locationsId' AS BIGINT), TRY_CAST(match->>'id' AS BIGINT)) AS location_id,
           match->>'name' AS location_name, city
    FROM matches
    WHERE match->>'name' IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coalesce(TRY_CAST(match->>'locationsId' AS BIGINT), TRY_CAST(match->>'id' AS BIGINT))
                               ORDER BY requested_at DESC, lookup_id DESC, place) = 1
)
SELECT st.location_id, st.location_name, st.city, st.country,
       CASE WHEN p.location_id IS NOT NULL AND (st.latitude IS NULL OR st.longitude IS NULL)
            THEN p.latitude ELSE st.latitude END AS latitude,
       CASE WHEN p.location_id IS NOT NULL AND (st.latitude IS NULL OR st.longitude IS NULL)
            THEN p.longitude ELSE st.longitude END AS longitude
FROM stations st LEFT JOIN places p ON p.location_id = st.location_id
UNION ALL
SELECT n.location_id, n.location_name, n.city, NULL, p.latitude, p.longitude
FROM named n LEFT JOIN places p ON p.location_id = n.location_id
WHERE n.location_id IN (SELECT location_id FROM readings WHERE location_id IS NOT NULL)
  AND n.location_id NOT IN (SELECT location_id FROM stations)
