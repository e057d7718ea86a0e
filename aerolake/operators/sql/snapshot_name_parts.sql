-- City slug and fetch time recorded in each distinct snapshot name.
WITH names AS (SELECT DISTINCT snapshot_name FROM snapshots),
parts AS (
    SELECT snapshot_name,
           regexp_matches(snapshot_name, '^aq_snapshot_(.+)_([0-9]{8})_([0-9]{6})\.json$') AS ok,
           regexp_extract(snapshot_name, '^aq_snapshot_(.+)_([0-9]{8})_([0-9]{6})\.json$', 1) AS slug,
           regexp_extract(snapshot_name, '^aq_snapshot_(.+)_([0-9]{8})_([0-9]{6})\.json$', 2)
           || regexp_extract(snapshot_name, '^aq_snapshot_(.+)_([0-9]{8})_([0-9]{6})\.json$', 3) AS digits
    FROM names
)
SELECT snapshot_name, CASE WHEN ok THEN slug END AS slug,
       CASE WHEN ok THEN try_strptime(digits, '%Y%m%d%H%M%S') END AS fetched_at
FROM parts
