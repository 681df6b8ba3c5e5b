-- All of season_finish_chances but the simulated chance.
WITH newest AS (
  SELECT * FROM $flatten_schedule_snapshots
  QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY league_id)
), games AS (
  SELECT *, [$score_number FOR score_text IN [pts_home, pts_away]] AS scores
  FROM newest WHERE game_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY league_id, game_id ORDER BY date_pos DESC, game_pos DESC) = 1
), records AS (
  SELECT league_id, [team_id_home, team_id_away][side] AS team_id,
    count(*) FILTER (game_date < DATE '2025-12-01' AND scores[side] > scores[3 - side]) AS wins,
    count(*) FILTER (game_date >= DATE '2025-12-01') AS games_left,
    count(*) OVER (PARTITION BY league_id) AS teams
  FROM games, (VALUES (1), (2)) sides(side)
  WHERE team_id_home <> team_id_away
  GROUP BY 1, 2
)
SELECT league_id, team_id, unnest(generate_series(1, teams))::INT AS place, wins, games_left FROM records
