WITH ends AS (
  SELECT run_date, unnest([run_date - 182, run_date]) AS day
  FROM (SELECT DISTINCT landed_at::DATE AS run_date FROM team_logs)
), requests AS (
  SELECT DISTINCT run_date, printf('%d-%02d', first_year, (first_year + 1) % 100) AS season
  FROM (SELECT *, year(day) - if(month(day) < 8, 1, 0) AS first_year FROM ends)
)
SELECT run_date, r.season, strftime(run_date - 182, '%m/%d/%Y') AS date_from,
  strftime(run_date, '%m/%d/%Y') AS date_to, count(log_id) AS rows_returned,
  count(DISTINCT (game_id, team_id)) FILTER (log_id IS NOT NULL) AS team_game_rows
FROM requests r
LEFT JOIN (SELECT * FROM $dated_logs WHERE season_type = 'Regular Season') l
  ON l.season = r.season AND landed_at::DATE <= run_date
  AND game_date > run_date - 182 AND game_date <= run_date
GROUP BY run_date, r.season
