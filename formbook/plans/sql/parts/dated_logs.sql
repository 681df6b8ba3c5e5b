-- Every delivered line with its date read and NaN as null.
SELECT game_id, team_id, season_id, team_name, team_abbreviation, team_city,
  CAST($utc_time AS DATE) AS game_date, matchup, wl, pts, fgm, fga,
  CASE WHEN NOT isnan(fg_pct) THEN fg_pct END AS fg_pct, reb, ast, tov, plus_minus,
  log_id, landed_at, season, season_type
FROM (SELECT *, game_date AS date_text FROM team_logs)
