SELECT * EXCLUDE (home_away_flag)
FROM $build_team_games
WHERE team_name IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY team_name ORDER BY game_date DESC NULLS LAST, game_id DESC, team_id DESC) = 1
