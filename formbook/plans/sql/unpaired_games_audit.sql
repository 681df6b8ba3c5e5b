WITH games AS (
  SELECT game_id,
    count(*) FILTER (home_away_flag = 'home') AS home_rows,
    count(*) FILTER (home_away_flag = 'away') AS away_rows,
    count(*) FILTER (home_away_flag IS NULL) AS unflagged_rows,
    sum(team_win)::BIGINT AS winners,
    home_rows * away_rows AS pairs
  FROM $team_lines
  GROUP BY game_id
)
SELECT game_id,
  CASE
    WHEN pairs = 0 THEN 'lost'
    WHEN pairs > 1 THEN 'multiplied'
    WHEN unflagged_rows > 0 THEN 'stray_row'
    WHEN winners <> 1 THEN 'bad_result'
  END AS problem,
  * EXCLUDE (game_id)
FROM games
WHERE problem IS NOT NULL
