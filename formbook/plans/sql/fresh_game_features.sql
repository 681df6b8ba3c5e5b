WITH sides AS (
  SELECT snapshot_id, date_pos, game_pos, side, team_name, game_date
  FROM (
    SELECT *, unnest(['home', 'away']) AS side, unnest([home, visitor]) AS schedule_name
    FROM $current_listings
  ) JOIN $resolve_schedule_names USING (schedule_name)
  WHERE team_name IS NOT NULL
), histories AS (
  SELECT d.*, g.* EXCLUDE (team_name, game_date), g.game_date AS played_on,
    row_number() OVER (PARTITION BY d.team_name, d.game_date
      ORDER BY g.game_date DESC, g.game_id DESC, g.team_id DESC) AS back
  FROM (SELECT DISTINCT team_name, game_date FROM sides) d
  JOIN $team_lines g ON g.team_name = d.team_name AND g.game_date < d.game_date
)
SELECT snapshot_id, date_pos, game_pos, side, team_name, game_date, count(back) AS games_before,
  if(count(pts) FILTER (back <= 3) = 3, avg(pts) FILTER (back <= 3), NULL) AS pts_roll_3,
  if(count(pts) FILTER (back <= 5) = 5, avg(pts) FILTER (back <= 5), NULL) AS pts_roll_5,
  if(count(pts) FILTER (back <= 10) = 10, avg(pts) FILTER (back <= 10), NULL) AS pts_roll_10,
  if(count(fgm) FILTER (back <= 3) = 3, avg(fgm) FILTER (back <= 3), NULL) AS fgm_roll_3,
  if(count(fgm) FILTER (back <= 5) = 5, avg(fgm) FILTER (back <= 5), NULL) AS fgm_roll_5,
  if(count(fgm) FILTER (back <= 10) = 10, avg(fgm) FILTER (back <= 10), NULL) AS fgm_roll_10,
  if(count(fga) FILTER (back <= 3) = 3, avg(fga) FILTER (back <= 3), NULL) AS fga_roll_3,
  if(count(fga) FILTER (back <= 5) = 5, avg(fga) FILTER (back <= 5), NULL) AS fga_roll_5,
  if(count(fga) FILTER (back <= 10) = 10, avg(fga) FILTER (back <= 10), NULL) AS fga_roll_10,
  if(count(fg_pct) FILTER (back <= 3) = 3, avg(fg_pct) FILTER (back <= 3), NULL) AS fg_pct_roll_3,
  if(count(fg_pct) FILTER (back <= 5) = 5, avg(fg_pct) FILTER (back <= 5), NULL) AS fg_pct_roll_5,
  if(count(fg_pct) FILTER (back <= 10) = 10, avg(fg_pct) FILTER (back <= 10), NULL) AS fg_pct_roll_10,
  if(count(reb) FILTER (back <= 3) = 3, avg(reb) FILTER (back <= 3), NULL) AS reb_roll_3,
  if(count(reb) FILTER (back <= 5) = 5, avg(reb) FILTER (back <= 5), NULL) AS reb_roll_5,
  if(count(reb) FILTER (back <= 10) = 10, avg(reb) FILTER (back <= 10), NULL) AS reb_roll_10,
  if(count(ast) FILTER (back <= 3) = 3, avg(ast) FILTER (back <= 3), NULL) AS ast_roll_3,
  if(count(ast) FILTER (back <= 5) = 5, avg(ast) FILTER (back <= 5), NULL) AS ast_roll_5,
  if(count(ast) FILTER (back <= 10) = 10, avg(ast) FILTER (back <= 10), NULL) AS ast_roll_10,
  if(count(tov) FILTER (back <= 3) = 3, avg(tov) FILTER (back <= 3), NULL) AS tov_roll_3,
  if(count(tov) FILTER (back <= 5) = 5, avg(tov) FILTER (back <= 5), NULL) AS tov_roll_5,
  if(count(tov) FILTER (back <= 10) = 10, avg(tov) FILTER (back <= 10), NULL) AS tov_roll_10,
  if(count(plus_minus) FILTER (back <= 3) = 3, avg(plus_minus) FILTER (back <= 3), NULL) AS plus_minus_roll_3,
  if(count(plus_minus) FILTER (back <= 5) = 5, avg(plus_minus) FILTER (back <= 5), NULL) AS plus_minus_roll_5,
  if(count(plus_minus) FILTER (back <= 10) = 10, avg(plus_minus) FILTER (back <= 10), NULL) AS plus_minus_roll_10,
  if(count(back) >= 1, sum(team_win) FILTER (back <= 1), NULL)::BIGINT AS win_streak_1,
  if(count(back) >= 3, sum(team_win) FILTER (back <= 3), NULL)::BIGINT AS win_streak_3,
  if(count(back) >= 5, sum(team_win) FILTER (back <= 5), NULL)::BIGINT AS win_streak_5,
  if(count(back) >= 10, sum(team_win) FILTER (back <= 10), NULL)::BIGINT AS win_streak_10,
  (game_date - max(played_on))::INT AS rest_days,
  if(rest_days <= 1, 1, 0) AS is_b2b,
  if(rest_days >= 3, 1, 0) AS rest_3plus
FROM sides LEFT JOIN histories USING (team_name, game_date)
GROUP BY snapshot_id, date_pos, game_pos, side, team_name, game_date
