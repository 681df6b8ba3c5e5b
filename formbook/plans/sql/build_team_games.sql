SELECT *,
  if(count(pts) OVER last_3 = 3, avg(pts) OVER last_3, NULL) AS pts_roll_3,
  if(count(pts) OVER last_5 = 5, avg(pts) OVER last_5, NULL) AS pts_roll_5,
  if(count(pts) OVER last_10 = 10, avg(pts) OVER last_10, NULL) AS pts_roll_10,
  if(count(fgm) OVER last_3 = 3, avg(fgm) OVER last_3, NULL) AS fgm_roll_3,
  if(count(fgm) OVER last_5 = 5, avg(fgm) OVER last_5, NULL) AS fgm_roll_5,
  if(count(fgm) OVER last_10 = 10, avg(fgm) OVER last_10, NULL) AS fgm_roll_10,
  if(count(fga) OVER last_3 = 3, avg(fga) OVER last_3, NULL) AS fga_roll_3,
  if(count(fga) OVER last_5 = 5, avg(fga) OVER last_5, NULL) AS fga_roll_5,
  if(count(fga) OVER last_10 = 10, avg(fga) OVER last_10, NULL) AS fga_roll_10,
  if(count(fg_pct) OVER last_3 = 3, avg(fg_pct) OVER last_3, NULL) AS fg_pct_roll_3,
  if(count(fg_pct) OVER last_5 = 5, avg(fg_pct) OVER last_5, NULL) AS fg_pct_roll_5,
  if(count(fg_pct) OVER last_10 = 10, avg(fg_pct) OVER last_10, NULL) AS fg_pct_roll_10,
  if(count(reb) OVER last_3 = 3, avg(reb) OVER last_3, NULL) AS reb_roll_3,
  if(count(reb) OVER last_5 = 5, avg(reb) OVER last_5, NULL) AS reb_roll_5,
  if(count(reb) OVER last_10 = 10, avg(reb) OVER last_10, NULL) AS reb_roll_10,
  if(count(ast) OVER last_3 = 3, avg(ast) OVER last_3, NULL) AS ast_roll_3,
  if(count(ast) OVER last_5 = 5, avg(ast) OVER last_5, NULL) AS ast_roll_5,
  if(count(ast) OVER last_10 = 10, avg(ast) OVER last_10, NULL) AS ast_roll_10,
  if(count(tov) OVER last_3 = 3, avg(tov) OVER last_3, NULL) AS tov_roll_3,
  if(count(tov) OVER last_5 = 5, avg(tov) OVER last_5, NULL) AS tov_roll_5,
  if(count(tov) OVER last_10 = 10, avg(tov) OVER last_10, NULL) AS tov_roll_10,
  if(count(plus_minus) OVER last_3 = 3, avg(plus_minus) OVER last_3, NULL) AS plus_minus_roll_3,
  if(count(plus_minus) OVER last_5 = 5, avg(plus_minus) OVER last_5, NULL) AS plus_minus_roll_5,
  if(count(plus_minus) OVER last_10 = 10, avg(plus_minus) OVER last_10, NULL) AS plus_minus_roll_10,
  if(count(*) OVER last_1 = 1, sum(team_win) OVER last_1, NULL)::BIGINT AS win_streak_1,
  if(count(*) OVER last_3 = 3, sum(team_win) OVER last_3, NULL)::BIGINT AS win_streak_3,
  if(count(*) OVER last_5 = 5, sum(team_win) OVER last_5, NULL)::BIGINT AS win_streak_5,
  if(count(*) OVER last_10 = 10, sum(team_win) OVER last_10, NULL)::BIGINT AS win_streak_10,
  lag(game_date) OVER history AS prev_game_date,
  (game_date - prev_game_date)::INT AS rest_days,
  if(rest_days <= 1, 1, 0) AS is_b2b,
  if(rest_days >= 3, 1, 0) AS rest_3plus
FROM $team_lines
WINDOW history AS (PARTITION BY team_id ORDER BY game_date NULLS LAST, game_id),
  last_1 AS (history ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING),
  last_3 AS (history ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
  last_5 AS (history ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
  last_10 AS (history ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
