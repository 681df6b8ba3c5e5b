WITH cells AS (
  SELECT file_id, line_no::INT AS line_no,
    nullif(fields[list_position(names, 'game_id')], '') AS game_id,
    nullif(fields[list_position(names, 'team_id')], '') AS team_id,
    nullif(fields[list_position(names, 'season_id')], '') AS season_id,
    nullif(fields[list_position(names, 'team_name')], '') AS team_name,
    nullif(fields[list_position(names, 'team_abbreviation')], '') AS team_abbreviation,
    nullif(fields[list_position(names, 'team_city')], '') AS team_city,
    nullif(fields[list_position(names, 'game_date')], '') AS date_text,
    nullif(fields[list_position(names, 'matchup')], '') AS matchup,
    nullif(fields[list_position(names, 'wl')], '') AS wl,
    nullif(fields[list_position(names, 'pts')], '') AS pts,
    nullif(fields[list_position(names, 'fgm')], '') AS fgm,
    nullif(fields[list_position(names, 'fga')], '') AS fga,
    nullif(fields[list_position(names, 'fg_pct')], '') AS fg_pct,
    nullif(fields[list_position(names, 'reb')], '') AS reb,
    nullif(fields[list_position(names, 'ast')], '') AS ast,
    nullif(fields[list_position(names, 'tov')], '') AS tov,
    nullif(fields[list_position(names, 'plus_minus')], '') AS plus_minus
  FROM $file_lines JOIN $file_headers USING (file_id)
  WHERE status = 'ok' AND line_no > 1 AND NOT open_quote AND len(fields) = len(names)
)
SELECT file_id, line_no, game_id, try_cast(team_id AS BIGINT) AS team_id, season_id, team_name,
  team_abbreviation, team_city, CAST($utc_time AS DATE) AS game_date, matchup, wl,
  try_cast(COLUMNS('^(pts|fgm|fga)') AS INT), try_cast(fg_pct AS DOUBLE) AS fg_pct,
  try_cast(COLUMNS('^(reb|ast|tov|plus_minus)') AS INT)
FROM cells
WHERE game_id IS NOT NULL
  AND regexp_full_match(team_id, '-?\d+') AND try_cast(team_id AS BIGINT) IS NOT NULL
  AND (fg_pct IS NULL OR regexp_full_match(fg_pct, '-?\d+(\.\d+)?'))
  AND list_bool_and([n IS NULL OR (regexp_full_match(n, '-?\d+') AND try_cast(n AS INT) IS NOT NULL)
    FOR n IN [pts, fgm, fga, reb, ast, tov, plus_minus]])
