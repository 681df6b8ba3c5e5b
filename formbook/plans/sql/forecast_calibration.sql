SELECT model_name, least(floor(p_home * 10), 9)::INT AS bucket, count(*) AS games,
  avg(p_home) AS mean_p_home, avg(home_win) AS home_win_rate, avg((p_home - home_win) ** 2) AS brier
FROM $grade_forecasts
GROUP BY model_name, bucket
