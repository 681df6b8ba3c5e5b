WITH listed AS (
  SELECT team_name, count(*) AS listings
  FROM (SELECT unnest([home, visitor]) AS schedule_name FROM $upcoming_schedule)
  JOIN $resolve_schedule_names USING (schedule_name)
  GROUP BY team_name
), latest AS (
  SELECT team_name, game_date, (24 - list_count([*COLUMNS('_roll_')]))::INT AS missing_means
  FROM $latest_team_features
)
SELECT team_name,
  CASE
    WHEN game_date IS NULL THEN 'undated'
    WHEN game_date > DATE '2025-12-01' THEN 'future_date'
    WHEN game_date < DATE '2025-11-01' THEN 'stale'
    WHEN missing_means > 0 THEN 'gaps'
  END AS problem,
  game_date AS last_game_date, missing_means, listings
FROM latest JOIN listed USING (team_name)
WHERE problem IS NOT NULL
