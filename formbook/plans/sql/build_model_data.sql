SELECT
  home_game_id, home_team_id, home_season_id, home_team_name, home_game_date,
  coalesce(COLUMNS('^home_(pts|fgm|fga|fg_pct|reb|ast|tov|plus_minus)\z'), 0),
  home_home_away_flag, home_team_win,
  coalesce(COLUMNS('^home_.*(roll|streak)_'), 0),
  home_prev_game_date,
  coalesce(COLUMNS('^home_(rest_days|is_b2b|rest_3plus)'), 0),
  away_game_id, away_team_id, away_season_id, away_team_name, away_game_date,
  coalesce(COLUMNS('^away_(pts|fgm|fga|fg_pct|reb|ast|tov|plus_minus)\z'), 0),
  away_home_away_flag, away_team_win,
  coalesce(COLUMNS('^away_.*(roll|streak)_'), 0),
  away_prev_game_date,
  coalesce(COLUMNS('^away_(rest_days|is_b2b|rest_3plus)'), 0),
  home_win,
  coalesce(home_pts::DOUBLE - away_pts, 0) AS diff_pts,
  coalesce(home_fgm::DOUBLE - away_fgm, 0) AS diff_fgm,
  coalesce(home_fga::DOUBLE - away_fga, 0) AS diff_fga,
  coalesce(home_fg_pct::DOUBLE - away_fg_pct, 0) AS diff_fg_pct,
  coalesce(home_reb::DOUBLE - away_reb, 0) AS diff_reb,
  coalesce(home_ast::DOUBLE - away_ast, 0) AS diff_ast,
  coalesce(home_tov::DOUBLE - away_tov, 0) AS diff_tov,
  coalesce(home_plus_minus::DOUBLE - away_plus_minus, 0) AS diff_plus_minus
FROM $pairs
