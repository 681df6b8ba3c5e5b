SELECT team_name, row_number() OVER (ORDER BY team_name) AS name_no, count(*) AS games,
  count(DISTINCT team_id) AS team_ids, min(game_date) AS first_date, max(game_date) AS last_date
FROM $newest_logs
WHERE team_name IS NOT NULL
GROUP BY team_name
