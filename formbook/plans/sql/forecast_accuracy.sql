WITH counts AS (
  SELECT model_name, count(*) AS games, sum(correct)::BIGINT AS correct_games,
    avg(home_win) AS home_win_rate,
    10000 * correct_games // games AS whole, 10000 * correct_games % games AS rest
  FROM $grade_forecasts
  GROUP BY model_name
)
SELECT model_name, games, correct_games,
  (whole + if(2 * rest > games OR (2 * rest = games AND whole % 2 = 1), 1, 0)) / 10000 AS accuracy,
  home_win_rate
FROM counts
