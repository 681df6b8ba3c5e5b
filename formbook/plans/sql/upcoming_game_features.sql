WITH resolved AS $resolve_schedule_names, form AS (
  SELECT schedule_name AS listed, team_name AS team,
    coalesce(COLUMNS('_roll_|win_streak_|rest_days|is_b2b|rest_3plus'), 0)
  FROM resolved JOIN $latest_team_features USING (team_name)
)
SELECT snapshot_id, date_pos, game_pos, game_date, home, visitor, home_team, away_team,
  COLUMNS('_roll_|win_streak_|rest_days|is_b2b|rest_3plus')
FROM $upcoming_schedule
JOIN (SELECT COLUMNS('(.*)') AS 'home_\1' FROM form) ON home_listed = home
JOIN (SELECT COLUMNS('(.*)') AS 'away_\1' FROM form) ON away_listed = visitor
