WITH merged AS (
  SELECT * EXCLUDE (preference)
  FROM (
    SELECT game_id, team_id, 'logs' AS origin, game_date, team_win, pts::DOUBLE AS pts,
      0 AS preference
    FROM $team_lines
    UNION ALL
    SELECT game_id, team_id, 'master', game_date, team_win, stat_pts,
      if(home_away_flag = 'home', 1, 2)
    FROM $refresh_team_form
    WHERE team_id IS NOT NULL
  )
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY preference) = 1
)
SELECT *,
  if(count(pts) OVER last_3 = 3, avg(pts) OVER last_3, NULL) AS pts_roll_3,
  if(count(pts) OVER last_5 = 5, avg(pts) OVER last_5, NULL) AS pts_roll_5,
  if(count(pts) OVER last_10 = 10, avg(pts) OVER last_10, NULL) AS pts_roll_10,
  (game_date - lag(game_date) OVER history)::INT AS rest_days
FROM merged
WINDOW history AS (PARTITION BY team_id ORDER BY game_date NULLS LAST, game_id),
  last_3 AS (history ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
  last_5 AS (history ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
  last_10 AS (history ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
