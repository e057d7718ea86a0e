-- One row per distinct whole snapshot row.
SELECT snapshot_name, landed_at, CAST(len(results) AS INTEGER) AS n_results
FROM (SELECT DISTINCT snapshot_name, landed_at, meta, results FROM snapshots)
