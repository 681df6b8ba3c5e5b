SELECT home_game_id AS game_id, home_team_id, away_team_id, home_game_date AS game_date,
  home_pts, away_pts, home_pts::DOUBLE - away_pts AS diff_pts, home_win
FROM $pairs
