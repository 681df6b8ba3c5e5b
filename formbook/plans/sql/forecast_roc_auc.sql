WITH ranked AS (
  SELECT model_name, home_win,
    rank() OVER (PARTITION BY model_name ORDER BY p_home)
      + (count(*) OVER (PARTITION BY model_name, p_home) - 1) / 2 AS mid_rank
  FROM $grade_forecasts
)
SELECT model_name, sum(home_win)::BIGINT AS positives, sum(1 - home_win)::BIGINT AS negatives,
  (sum(mid_rank * home_win) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY model_name
