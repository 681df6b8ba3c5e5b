WITH games AS $stream_matchup_pairing, sides AS (
  SELECT game_id, game_date, home_team_id AS team, away_team_id AS other, home_win AS won,
    diff_pts AS margin, true AS at_home
  FROM games
  UNION ALL
  SELECT game_id, game_date, away_team_id, home_team_id, 1 - home_win, -diff_pts, false
  FROM games
)
SELECT game_id, team AS home_team_id, other AS away_team_id, game_date,
  count(*) OVER earlier AS meetings_before,
  coalesce(sum(won) OVER earlier, 0)::BIGINT AS wins_before,
  avg(margin) OVER earlier AS mean_margin_before
FROM sides
WINDOW earlier AS (PARTITION BY team, other ORDER BY game_date NULLS LAST, game_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY at_home
