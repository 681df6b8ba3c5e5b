SELECT
  CASE WHEN home_rest_days IS NULL THEN 'unknown' WHEN home_rest_days <= 1 THEN 'b2b'
    WHEN home_rest_days = 2 THEN 'normal' ELSE 'rested' END AS home_rest,
  CASE WHEN away_rest_days IS NULL THEN 'unknown' WHEN away_rest_days <= 1 THEN 'b2b'
    WHEN away_rest_days = 2 THEN 'normal' ELSE 'rested' END AS away_rest,
  CASE sign(home_win_streak_10 - away_win_streak_10)
    WHEN 1 THEN 'home' WHEN -1 THEN 'away' WHEN 0 THEN 'level' ELSE 'unknown' END AS better_form,
  count(*) AS games, sum(home_win)::BIGINT AS home_wins, avg(home_win) AS home_win_rate,
  avg(home_pts::DOUBLE - away_pts) AS mean_margin
FROM $pairs
GROUP BY home_rest, away_rest, better_form
