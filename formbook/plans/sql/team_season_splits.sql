SELECT season, season_type, team_id, count(*) AS games, sum(team_win)::BIGINT AS wins,
  count(*) FILTER (home_away_flag = 'home') AS home_games,
  count(*) FILTER (home_away_flag = 'home' AND team_win = 1) AS home_wins,
  count(*) FILTER (home_away_flag = 'away') AS away_games,
  count(*) FILTER (home_away_flag = 'away' AND team_win = 1) AS away_wins,
  count(*) FILTER (is_b2b = 1) AS b2b_games,
  count(*) FILTER (is_b2b = 1 AND team_win = 1) AS b2b_wins,
  avg(g.pts) AS mean_pts, avg(g.plus_minus) AS mean_plus_minus
FROM $build_team_games g JOIN $newest_logs USING (game_id, team_id)
GROUP BY season, season_type, team_id
