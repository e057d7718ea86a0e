-- Snapshot documents that carry at least one reading.
SELECT snapshot_name, landed_at, CAST(len(results) AS INTEGER) AS n_results FROM snapshots
WHERE len(results) > 0
