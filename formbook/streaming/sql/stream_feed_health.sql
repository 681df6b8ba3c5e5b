SELECT landed_at::DATE AS landing_date, count(*) AS deliveries, count(DISTINCT log_id) AS log_lines,
  count(DISTINCT log_id) FILTER (game_date IS NULL) AS undated_lines,
  count(DISTINCT log_id) FILTER (landed_at::DATE - game_date > 2) AS late_lines,
  count(DISTINCT log_id) FILTER (wl IS NULL) AS unfinished_lines,
  max(landed_at::DATE - game_date)::INT AS max_delay_days
FROM $dated_logs
GROUP BY landing_date
