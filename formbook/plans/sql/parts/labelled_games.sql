-- The completed games of a table named games, with numeric scores and their label.
SELECT *, if(pts_home > pts_away, 1, 0) AS home_win
FROM (
  SELECT game_id, game_date, team_id_home, team_name_home, team_id_away, team_name_away,
    scores[1] AS pts_home, scores[2] AS pts_away
  FROM (SELECT *, [$score_number FOR score_text IN [pts_home, pts_away]] AS scores FROM games) g
  WHERE g.pts_home IS NOT NULL AND g.pts_away IS NOT NULL
)
