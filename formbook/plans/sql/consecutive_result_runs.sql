WITH placed AS (
  SELECT game_id, team_id, game_date, team_win,
    row_number() OVER (PARTITION BY team_id ORDER BY game_date NULLS LAST, game_id) AS place
  FROM $team_lines
), runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY team_id, team_win ORDER BY place) AS run
  FROM placed
), lengths AS (
  SELECT *,
    (2 * team_win - 1) * row_number() OVER (PARTITION BY team_id, team_win, run ORDER BY place)
      AS run_after
  FROM runs
)
SELECT game_id, team_id, game_date, team_win,
  lag(run_after, 1, 0) OVER (PARTITION BY team_id ORDER BY place) AS run_before
FROM lengths
