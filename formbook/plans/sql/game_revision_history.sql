WITH sightings AS (
  SELECT l.*, fetched_at, to_json((game_date, team_id_home, team_id_away, pts_home, pts_away)) AS state
  FROM $flatten_schedule_snapshots l JOIN schedule_snapshots USING (snapshot_id)
  WHERE game_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY game_id, snapshot_id ORDER BY date_pos DESC, game_pos DESC) = 1
), starts AS (
  SELECT * FROM sightings
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY game_id ORDER BY snapshot_id)
)
SELECT game_id, (row_number() OVER versions)::INT AS version_no, snapshot_id,
  fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to,
  game_date, team_id_home, team_id_away, pts_home, pts_away
FROM starts
WINDOW versions AS (PARTITION BY game_id ORDER BY snapshot_id)
