SELECT * EXCLUDE (log_id, landed_at, season, season_type)
FROM $dated_logs
WHERE season_type = 'Regular Season' AND season IN ('2024-25', '2025-26')
  AND game_date BETWEEN DATE '2025-06-03' AND DATE '2025-12-01'
QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY log_id DESC) = 1
