-- Readings in the replies with status 200 whose body is a JSON object.
WITH good AS (
    SELECT request_id, CAST(body AS JSON) AS body
    FROM responses
    WHERE http_status = 200 AND json_valid(body)
), elements AS (
    SELECT request_id, unnest(CAST(body->'results' AS JSON[])) AS e
    FROM good
    WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
)
SELECT request_id, CAST(e->>'locationsId' AS BIGINT) AS location_id, CAST(e->>'sensorsId' AS BIGINT) AS sensor_id,
       CAST(e->>'value' AS DOUBLE) AS value, CAST(e->>'$.coordinates.latitude' AS DOUBLE) AS latitude,
       CAST(e->>'$.coordinates.longitude' AS DOUBLE) AS longitude,
       try_strptime(e->>'$.datetime.utc', '%Y-%m-%dT%H:%M:%SZ') AS last_updated
FROM elements
