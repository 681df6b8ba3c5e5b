SELECT (SELECT count(*) FROM team_logs) AS rows_before, count(*) AS rows_after,
  count(DISTINCT game_id) AS games, min(game_date) AS first_date, max(game_date) AS last_date,
  count(*) - count(game_date) AS undated_rows, count(DISTINCT team_name) AS team_names
FROM $newest_logs
