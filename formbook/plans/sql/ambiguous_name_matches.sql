SELECT schedule_name, r.team_name, count(DISTINCT t.team_name) AS matching_names,
  count(DISTINCT team_id) AS matching_team_ids
FROM $resolve_schedule_names r
JOIN (SELECT DISTINCT team_name, team_id FROM $team_lines) t ON contains(t.team_name, schedule_name)
WHERE tier = 'substring'
GROUP BY schedule_name, r.team_name
HAVING matching_team_ids > 1
