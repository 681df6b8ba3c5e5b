WITH resolved AS $resolve_schedule_names
SELECT snapshot_id, date_pos, game_pos, game_date, home, visitor,
  CASE coalesce(h.tier, 'blank') WHEN 'blank' THEN 'no_name' WHEN 'unresolved' THEN 'unknown_name' END
    AS home_problem,
  CASE coalesce(v.tier, 'blank') WHEN 'blank' THEN 'no_name' WHEN 'unresolved' THEN 'unknown_name' END
    AS visitor_problem
FROM $upcoming_schedule
LEFT JOIN resolved h ON h.schedule_name = home
LEFT JOIN resolved v ON v.schedule_name = visitor
WHERE h.team_name IS NULL OR v.team_name IS NULL
