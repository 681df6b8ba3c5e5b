WITH known AS (
  SELECT DISTINCT team_name FROM $team_lines WHERE team_name IS NOT NULL
), names AS (
  SELECT DISTINCT unnest([team_name_home, team_name_away]) AS schedule_name
  FROM $flatten_schedule_snapshots
), offers AS (
  SELECT schedule_name,
    regexp_full_match(schedule_name, '[[:space:]]*') AS is_blank,
    (SELECT team_name FROM known WHERE team_name = schedule_name) AS by_name,
    (SELECT first(team_name ORDER BY priority, team_name)
      FROM team_aliases a JOIN known USING (team_name) WHERE a.alias = schedule_name) AS by_alias,
    (SELECT min(team_name) FROM known WHERE contains(team_name, schedule_name)) AS by_part
  FROM names
  WHERE schedule_name IS NOT NULL
)
SELECT schedule_name,
  CASE
    WHEN is_blank THEN 'blank'
    WHEN by_name IS NOT NULL THEN 'exact'
    WHEN by_alias IS NOT NULL THEN 'alias'
    WHEN by_part IS NOT NULL THEN 'substring'
    ELSE 'unresolved'
  END AS tier,
  CASE WHEN NOT is_blank THEN coalesce(by_name, by_alias, by_part) END AS team_name
FROM offers
