WITH RECURSIVE uses AS (
  SELECT team_id, if(regexp_full_match(team_name, '[[:space:]]*'), NULL, team_name) AS name,
    count(*) AS games
  FROM $newest_logs
  GROUP BY team_id, name
), reach (team_id, other_id) AS (
  SELECT team_id, team_id FROM uses
  UNION
  SELECT r.team_id, b.team_id
  FROM reach r JOIN uses a ON a.team_id = r.other_id JOIN uses b ON b.name = a.name
), members AS (
  SELECT team_id, min(other_id) AS club_id FROM reach GROUP BY team_id
), clubs AS (
  SELECT club_id, count(DISTINCT team_id) AS club_team_ids, count(DISTINCT name) AS club_names,
    sum(games)::BIGINT AS club_games
  FROM members JOIN uses USING (team_id)
  GROUP BY club_id
)
SELECT * FROM members JOIN clubs USING (club_id)
