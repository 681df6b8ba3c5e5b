WITH sides AS (
  SELECT true AS training, COLUMNS('_roll_|_streak_|rest_days|is_b2b|rest_3plus')::DOUBLE
  FROM $pregame_feature_matrix
  UNION ALL
  SELECT false, COLUMNS('_roll_|_streak_|rest_days|is_b2b|rest_3plus')::DOUBLE
  FROM $upcoming_game_features
)
SELECT feature,
  avg(value) FILTER (training) AS train_mean,
  stddev_pop(value) FILTER (training) AS train_stddev,
  avg(value) FILTER (NOT training) AS upcoming_mean,
  stddev_pop(value) FILTER (NOT training) AS upcoming_stddev,
  (upcoming_mean - train_mean) / nullif(train_stddev, 0) AS shift
FROM (UNPIVOT sides ON COLUMNS(* EXCLUDE (training)) INTO NAME feature VALUE value)
GROUP BY feature
