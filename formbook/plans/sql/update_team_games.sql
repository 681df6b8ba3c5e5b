WITH arrivals AS (
  SELECT game_id, team_id, log_id, landed_at >= TIMESTAMP '2025-11-29' AS in_batch FROM team_logs
), actions AS (
  SELECT game_id, team_id,
    CASE
      WHEN bool_and(in_batch) THEN 'inserted'
      WHEN arg_max(in_batch, log_id) THEN 'replaced'
      ELSE 'recomputed'
    END AS action
  FROM arrivals
  GROUP BY game_id, team_id
)
SELECT *
FROM $build_team_games JOIN actions USING (game_id, team_id)
WHERE team_id IN (SELECT team_id FROM arrivals WHERE in_batch)
