WITH times AS (
  SELECT DISTINCT log_id, $utc_time AS game_time
  FROM (SELECT log_id, game_date AS date_text FROM team_logs)
)
SELECT log_id, game_time, game_time::DATE AS game_date, strftime(game_time, '%m/%d/%Y') AS us_date,
  printf('%d-%02d', first_year, (first_year + 1) % 100) AS season_label
FROM (SELECT *, year(game_time) - if(month(game_time) < 8, 1, 0) AS first_year FROM times)
