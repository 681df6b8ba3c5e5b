-- Two team rows for every completed game of a table named games.
WITH clean AS $labelled_games
SELECT game_date, game_id, 'home' AS home_away_flag, pts_home AS stat_pts,
  team_id_home AS team_id, team_name_home AS team_name, home_win AS team_win
FROM clean
UNION ALL
SELECT game_date, game_id, 'away', pts_away, team_id_away, team_name_away, 1 - home_win
FROM clean
