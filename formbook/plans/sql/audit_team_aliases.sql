WITH known AS (
  SELECT DISTINCT team_name AS name FROM $team_lines WHERE team_name IS NOT NULL
), offers AS (
  SELECT DISTINCT *,
    regexp_full_match(a.alias, '[[:space:]]*') AS is_blank,
    (SELECT name FROM known WHERE name = a.alias) AS by_name,
    (SELECT first(name ORDER BY b.priority, name)
      FROM team_aliases b JOIN known ON name = b.team_name WHERE b.alias = a.alias) AS by_alias,
    (SELECT min(name) FROM known WHERE contains(name, a.alias)) AS by_part
  FROM team_aliases a
)
SELECT alias, team_name, priority,
  CASE
    WHEN team_name NOT IN (SELECT name FROM known) THEN 'unknown_target'
    WHEN is_blank OR by_name IS NOT NULL THEN 'never_asked'
    WHEN by_alias <> team_name THEN 'outranked'
    ELSE 'chosen'
  END AS status,
  CASE WHEN NOT is_blank THEN coalesce(by_name, by_alias, by_part) END AS resolved_to
FROM offers
