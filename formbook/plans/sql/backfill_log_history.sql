SELECT * EXCLUDE (log_id, landed_at, file_id, line_no)
FROM (
  SELECT *, 'feed' AS origin FROM $dated_logs
  UNION ALL BY NAME
  SELECT l.*, f.season, f.season_type, 'file' AS origin
  FROM $load_log_files l JOIN log_files f USING (file_id)
)
QUALIFY row_number() OVER (
  PARTITION BY game_id, team_id ORDER BY log_id DESC NULLS LAST, file_id DESC, line_no DESC) = 1
