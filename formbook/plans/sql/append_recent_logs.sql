WITH regular AS (
  SELECT * FROM $dated_logs WHERE season_type = 'Regular Season'
), offered AS (
  SELECT *, false AS in_batch FROM regular
  WHERE season IN ('2024-25', '2025-26') AND landed_at < TIMESTAMP '2025-11-16'
    AND game_date BETWEEN DATE '2025-05-18' AND DATE '2025-11-15'
  UNION ALL
  SELECT *, true FROM regular
  WHERE season = '2025-26' AND game_date BETWEEN DATE '2025-11-02' AND DATE '2025-12-01'
)
SELECT * EXCLUDE (log_id, landed_at, season, season_type, in_batch),
  CASE
    WHEN NOT in_batch THEN 'kept'
    WHEN bool_and(in_batch) OVER (PARTITION BY game_id, team_id) THEN 'inserted'
    ELSE 'replaced'
  END AS action
FROM offered
QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY in_batch DESC, log_id DESC) = 1
