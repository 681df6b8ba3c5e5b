SELECT (row_number() OVER (ORDER BY game_date NULLS LAST, game_id, team_id))::INT AS row_no,
  * EXCLUDE (log_id, landed_at, season, season_type)
FROM $newest_logs
QUALIFY row_no <= 5
