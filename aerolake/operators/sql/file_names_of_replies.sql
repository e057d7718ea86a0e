-- Landing file name and request path of each reply.
SELECT request_id, replace(lower(city), ' ', '_') AS slug,
       'aq_snapshot_' || replace(lower(city), ' ', '_') || '_' || strftime(requested_at AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S')
           || '.json' AS snapshot_name,
       '/v3/locations/' || location_id || '/latest' AS request_path
FROM responses
WHERE city IS NOT NULL AND requested_at IS NOT NULL
