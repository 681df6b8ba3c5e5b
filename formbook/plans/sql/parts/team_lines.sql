-- The newest lines with their side and result.
SELECT game_id, team_id, season_id, team_name, game_date,
  pts, fgm, fga, fg_pct, reb, ast, tov, plus_minus,
  CASE WHEN contains(lower(matchup), 'vs.') THEN 'home' WHEN matchup IS NOT NULL THEN 'away' END
    AS home_away_flag,
  if(wl = 'W', 1, 0) AS team_win
FROM $newest_logs
