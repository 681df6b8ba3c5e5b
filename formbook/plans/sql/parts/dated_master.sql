-- The identified games of the landed master with their dates read.
SELECT * EXCLUDE (date_text) REPLACE (CAST($utc_time AS DATE) AS game_date)
FROM (SELECT *, game_date AS date_text FROM games_master)
WHERE game_id IS NOT NULL
