-- The listings of each league's newest snapshot that has any.
SELECT snapshot_id, date_pos, game_pos, league_id, game_id, game_date,
  team_name_home AS home, team_name_away AS visitor
FROM $flatten_schedule_snapshots
QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY league_id)
