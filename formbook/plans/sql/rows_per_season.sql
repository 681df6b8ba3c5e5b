SELECT season, season_type, count(*) AS landed_rows,
  count(DISTINCT (game_id, team_id)) AS team_game_rows,
  count(DISTINCT game_id) AS games, count(DISTINCT team_id) AS teams
FROM team_logs
GROUP BY season, season_type
