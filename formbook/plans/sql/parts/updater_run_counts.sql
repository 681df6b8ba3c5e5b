-- The snapshots that each run of versioned_updater_runs is first to see, and their results.
WITH first_seen AS (
  SELECT snapshot_id, fetched_at,
    1 + (fetched_at >= TIMESTAMP '2025-11-01')::INT + (fetched_at >= TIMESTAMP '2025-12-01')::INT AS run_no
  FROM schedule_snapshots
)
SELECT run_no, count(DISTINCT snapshot_id) AS new_snapshots,
  count(game_id) FILTER (game_time < fetched_at AND pts_home IS NOT NULL AND pts_away IS NOT NULL) AS results
FROM (VALUES (1), (2), (3), (4)) runs(run_no)
LEFT JOIN first_seen USING (run_no)
LEFT JOIN $flatten_schedule_snapshots USING (snapshot_id)
GROUP BY run_no
