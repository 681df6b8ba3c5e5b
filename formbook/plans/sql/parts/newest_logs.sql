-- The last delivered line of every team and game.
SELECT * FROM $dated_logs
QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY log_id DESC) = 1
