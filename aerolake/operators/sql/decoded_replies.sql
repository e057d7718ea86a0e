-- Whether each reply body is a JSON object, what it holds, and the text of those that are not.
WITH judged AS (
    SELECT request_id, body, coalesce(json_valid(body), false) AS valid
    FROM responses
), decoded AS (
    SELECT request_id, body, valid AND json_type(CASE WHEN valid THEN body END) = 'OBJECT' AS parsed
    FROM judged
)
SELECT request_id, coalesce(parsed, false) AS parsed,
       CASE WHEN parsed AND json_type(body, '$.results') = 'ARRAY' THEN json_array_length(body, '$.results') END AS n_results,
       CASE WHEN parsed THEN CAST(json_extract_string(body, '$.meta.found') AS BIGINT) END AS found,
       CASE WHEN NOT coalesce(parsed, false) THEN body END AS corrupt
FROM decoded
