WITH sides AS (
  SELECT snapshot_id, date_pos, game_pos, side, team_name, game_date
  FROM (
    SELECT *, unnest(['home', 'away']) AS side, unnest([home, visitor]) AS schedule_name
    FROM $upcoming_schedule
  ) JOIN $resolve_schedule_names USING (schedule_name)
  WHERE team_name IS NOT NULL
), days AS (
  SELECT team_name, game_date FROM $team_lines WHERE game_date < DATE '2025-12-01'
  UNION
  SELECT team_name, game_date FROM sides
), rested AS (
  SELECT *,
    (SELECT max(d.game_date) FROM days d WHERE d.team_name = s.team_name AND d.game_date < s.game_date)
      AS prev_game_date
  FROM sides s
)
SELECT *, (game_date - prev_game_date)::INT AS rest_days,
  if(rest_days <= 1, 1, 0) AS is_b2b, if(rest_days >= 3, 1, 0) AS rest_3plus
FROM rested
