WITH graded AS $grade_forecasts
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS games,
  count(*) FILTER (a.correct = 1 AND b.correct = 1) AS both_right,
  count(*) FILTER (a.correct = 1 AND b.correct = 0) AS only_a_right,
  count(*) FILTER (a.correct = 0 AND b.correct = 1) AS only_b_right,
  count(*) FILTER (a.correct = 0 AND b.correct = 0) AS both_wrong,
  avg((a.p_home - a.home_win) ** 2) AS brier_a, avg((b.p_home - b.home_win) ** 2) AS brier_b
FROM graded a JOIN graded b ON a.game_id = b.game_id AND a.model_name < b.model_name
GROUP BY model_a, model_b
