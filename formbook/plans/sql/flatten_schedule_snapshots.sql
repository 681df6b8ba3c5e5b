SELECT snapshot_id, date_pos::INT AS date_pos, game_pos::INT AS game_pos, league_id, game_time,
  json_extract_string(game, '$.gameId') AS game_id,
  game_time::DATE AS game_date,
  CASE WHEN json_type(game, '$.homeTeam.teamId') IN ('BIGINT', 'UBIGINT')
    THEN try_cast(json_extract_string(game, '$.homeTeam.teamId') AS BIGINT) END AS team_id_home,
  json_extract_string(game, '$.homeTeam.teamName') AS team_name_home,
  CASE WHEN json_type(game, '$.awayTeam.teamId') IN ('BIGINT', 'UBIGINT')
    THEN try_cast(json_extract_string(game, '$.awayTeam.teamId') AS BIGINT) END AS team_id_away,
  json_extract_string(game, '$.awayTeam.teamName') AS team_name_away,
  json_extract_string(game, '$.homeTeam.score') AS pts_home,
  json_extract_string(game, '$.awayTeam.score') AS pts_away
FROM (
  SELECT * EXCLUDE (games), generate_subscripts(games, 1) - 1 AS game_pos, unnest(games) AS game
  FROM $schedule_dates
  WHERE game_time IS NOT NULL
)
