SELECT model_name, date_trunc('week', game_date)::DATE AS week_start, count(*) AS games,
  sum(correct)::BIGINT AS correct_games, avg(correct) AS accuracy,
  avg((p_home - home_win) ** 2) AS brier
FROM $grade_forecasts
WHERE game_date IS NOT NULL
GROUP BY model_name, week_start
