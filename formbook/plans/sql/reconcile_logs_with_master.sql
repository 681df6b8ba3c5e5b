WITH lines AS $team_lines, master AS (
  SELECT *, [$score_number FOR score_text IN [pts_home, pts_away]] AS scores
  FROM $upsert_games_master
), counts AS (
  SELECT game_id, count(*) AS n FROM lines GROUP BY game_id
)
SELECT coalesce(c.game_id, m.game_id) AS game_id, coalesce(n, 0) AS log_rows,
  CASE
    WHEN c.game_id IS NULL THEN 'master_only'
    WHEN m.game_id IS NULL THEN 'logs_only'
    WHEN h.game_id IS NULL OR a.game_id IS NULL THEN 'unpaired'
    WHEN h.team_id IS DISTINCT FROM team_id_home OR a.team_id IS DISTINCT FROM team_id_away
      THEN 'teams_differ'
    WHEN h.game_date IS DISTINCT FROM m.game_date THEN 'date_differs'
    WHEN h.pts IS DISTINCT FROM scores[1] OR a.pts IS DISTINCT FROM scores[2] THEN 'score_differs'
    ELSE 'match'
  END AS status
FROM counts c
LEFT JOIN (lines h JOIN lines a ON a.game_id = h.game_id
    AND h.home_away_flag = 'home' AND a.home_away_flag = 'away')
  ON h.game_id = if(n = 2, c.game_id, NULL)
FULL JOIN master m ON m.game_id = c.game_id
