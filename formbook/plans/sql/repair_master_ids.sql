SELECT *, count(*) OVER twins AS stored_rows
FROM $dated_master
WINDOW twins AS (
  PARTITION BY if(regexp_full_match(game_id, '\d+'), '0' || ltrim(game_id, '0'), game_id))
QUALIFY length(game_id) = max(length(game_id)) OVER twins
