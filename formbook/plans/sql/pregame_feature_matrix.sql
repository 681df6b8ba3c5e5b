SELECT home_game_id AS game_id, home_team_id, away_team_id, home_win,
  COLUMNS('_roll_|_streak_|rest_days|is_b2b|rest_3plus')
FROM $build_model_data
