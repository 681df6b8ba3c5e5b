WITH landed AS (SELECT * FROM team_logs),
earlier AS (
  WITH team_logs AS (SELECT * FROM landed WHERE landed_at < TIMESTAMP '2025-11-29')
  SELECT * FROM $build_model_data
),
later AS $build_model_data,
compared AS (
  SELECT home_game_id AS game_id, home_team_id, away_team_id,
    CASE WHEN earlier.home_win IS NULL THEN 'inserted' WHEN later.home_win IS NULL THEN 'deleted'
      ELSE 'updated' END AS action,
    to_json(earlier) AS old_row, to_json(later) AS new_row,
    earlier.home_win AS old_home_win, later.home_win AS new_home_win,
    earlier.home_plus_minus_roll_10 - earlier.away_plus_minus_roll_10 AS old_gap,
    later.home_plus_minus_roll_10 - later.away_plus_minus_roll_10 AS new_gap
  FROM earlier FULL JOIN later USING (home_game_id, home_team_id, away_team_id)
)
SELECT game_id, home_team_id, away_team_id, action,
  if(action = 'updated', len([
    cell FOR cell IN list_zip(old_row -> '$.*', new_row -> '$.*')
    IF if(json_type(cell[1]) = 'DOUBLE',
          abs(try_cast(cell[1] AS DOUBLE) - try_cast(cell[2] AS DOUBLE)) > 1e-9,
          cell[1]::VARCHAR IS DISTINCT FROM cell[2]::VARCHAR)
  ]), NULL)::INT AS changed_columns,
  old_home_win, new_home_win, old_gap, new_gap
FROM compared
WHERE changed_columns IS DISTINCT FROM 0
