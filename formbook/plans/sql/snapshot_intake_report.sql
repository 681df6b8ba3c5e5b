WITH days AS $schedule_dates, listed AS $flatten_schedule_snapshots
SELECT snapshot_id, league_id,
  CASE
    WHEN coalesce(body, '') = '' THEN 'no_body'
    WHEN NOT json_valid(body) THEN 'not_json'
    WHEN json_type(body, '$.leagueSchedule.gameDates') = 'ARRAY' THEN 'ok'
    ELSE 'no_schedule'
  END AS status,
  (SELECT count(*) FROM days d WHERE d.snapshot_id = s.snapshot_id) AS dates,
  (SELECT count(*) FROM days d WHERE d.snapshot_id = s.snapshot_id AND game_time IS NULL) AS bad_dates,
  (SELECT count(*) FROM listed l WHERE l.snapshot_id = s.snapshot_id) AS listings,
  (SELECT count(*) FROM listed l WHERE l.snapshot_id = s.snapshot_id AND game_time < s.fetched_at
    AND pts_home IS NOT NULL AND pts_away IS NOT NULL) AS results,
  if(body IS NOT NULL AND snapshot_id > min(snapshot_id) OVER (PARTITION BY league_id, body), 1, 0)
    AS is_repeat
FROM schedule_snapshots s
