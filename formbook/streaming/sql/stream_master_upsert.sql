SELECT game_id, game_date, team_id_home, team_name_home, team_id_away, team_name_away,
  pts_home, pts_away, snapshot_id
FROM $flatten_schedule_snapshots JOIN schedule_snapshots USING (snapshot_id)
WHERE game_id IS NOT NULL AND game_time < fetched_at
  AND pts_home IS NOT NULL AND pts_away IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY game_id ORDER BY snapshot_id DESC, date_pos DESC, game_pos DESC) = 1
