SELECT row_number() OVER (ORDER BY l.team_id, l.game_date NULLS LAST, l.game_id) AS row_no,
  nullif(game_id, '') AS game_id, team_id,
  nullif(COLUMNS('season_id|team_name|team_abbreviation|team_city'), ''),
  game_date, nullif(COLUMNS('matchup|wl'), ''), pts, fgm, fga, fg_pct, reb, ast, tov, plus_minus
FROM $newest_logs l
