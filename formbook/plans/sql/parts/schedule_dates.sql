-- Every element of every snapshot's array of dates.
WITH documents AS (
  SELECT snapshot_id, league_id, fetched_at,
    json_extract(CASE WHEN json_valid(body) THEN body END, '$.leagueSchedule.gameDates[*]') AS days
  FROM schedule_snapshots
), days AS (
  SELECT * EXCLUDE (days), generate_subscripts(days, 1) - 1 AS date_pos, unnest(days) AS day
  FROM documents
)
SELECT snapshot_id, league_id, fetched_at, date_pos, $utc_time AS game_time,
  json_extract(day, '$.games[*]') AS games
FROM (SELECT *, json_extract_string(day, '$.gameDate') AS date_text FROM days)
