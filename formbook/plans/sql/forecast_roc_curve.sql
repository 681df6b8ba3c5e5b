WITH graded AS $grade_forecasts, steps AS (
  SELECT model_name, p_home AS threshold, sum(home_win) AS wins, sum(1 - home_win) AS losses
  FROM graded GROUP BY model_name, p_home
  UNION ALL
  SELECT DISTINCT model_name, NULL, 0, 0 FROM graded
)
SELECT model_name, row_number() OVER falling - 1 AS point_no, threshold,
  (sum(wins) OVER falling)::BIGINT AS tp, (sum(losses) OVER falling)::BIGINT AS fp,
  tp / nullif(sum(wins) OVER model, 0) AS tpr, fp / nullif(sum(losses) OVER model, 0) AS fpr
FROM steps
WINDOW model AS (PARTITION BY model_name), falling AS (model ORDER BY threshold DESC NULLS FIRST)
