-- Every home row with every away row of its game, nulls kept.
WITH team_games AS $build_team_games
SELECT *, home_team_win AS home_win
FROM (SELECT COLUMNS('(.*)') AS 'home_\1' FROM team_games WHERE home_away_flag = 'home')
JOIN (SELECT COLUMNS('(.*)') AS 'away_\1' FROM team_games WHERE home_away_flag = 'away')
  ON home_game_id = away_game_id
