WITH headers AS (
  SELECT *,
    ['game_id', 'team_id', 'season_id', 'team_name', 'team_abbreviation', 'team_city', 'game_date',
      'matchup', 'wl', 'pts', 'fgm', 'fga', 'fg_pct', 'reb', 'ast', 'tov', 'plus_minus'] AS known
  FROM $file_headers
), written AS (
  SELECT file_id, count(*) FILTER (line_no > 1 AND line <> '') AS data_lines
  FROM $file_lines GROUP BY file_id
), accepted AS (
  SELECT file_id, count(*) AS lines FROM $load_log_files GROUP BY file_id
)
SELECT file_id, status,
  coalesce(array_to_string(list_sort([c FOR c IN known IF NOT list_contains(names, c)]), ','), '')
    AS missing_columns,
  coalesce(array_to_string(
    list_sort(list_distinct([c FOR c IN names IF NOT list_contains(known, c)])), ','), '')
    AS extra_columns,
  data_lines,
  coalesce(lines, 0) AS accepted_lines,
  data_lines - accepted_lines AS rejected_lines
FROM headers JOIN written USING (file_id) LEFT JOIN accepted USING (file_id)
