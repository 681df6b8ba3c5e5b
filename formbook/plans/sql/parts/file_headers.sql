-- Every export's lower-cased header names and its status.
SELECT file_id, names,
  CASE
    WHEN csv_text = '' THEN 'empty'
    WHEN len(list_distinct(names)) < len(names) THEN 'repeated_name'
    WHEN NOT list_has_all(names, ['game_id', 'team_id']) THEN 'missing_key'
    ELSE 'ok'
  END AS status
FROM (SELECT file_id, [lower(name) FOR name IN fields] AS names FROM $file_lines WHERE line_no = 1)
JOIN log_files USING (file_id)
