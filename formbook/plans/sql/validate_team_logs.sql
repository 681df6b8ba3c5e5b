WITH checked AS (
  SELECT DISTINCT log_id, game_id, team_id,
    d.game_date IS NULL AS bad_date,
    season_label <> season AS wrong_season,
    NOT regexp_matches(lower(coalesce(matchup, '')), 'vs\.|@') AS no_side,
    coalesce(wl, '') NOT IN ('W', 'L') AS bad_result,
    regexp_full_match(coalesce(team_name, ''), '[[:space:]]*') AS no_name,
    list_count([pts, fgm, fga, fg_pct, reb, ast, tov, plus_minus]) < 8 OR isnan(fg_pct)
      AS missing_stat
  FROM team_logs JOIN $normalize_game_dates d USING (log_id)
)
SELECT log_id, problem, game_id, team_id
FROM checked
UNPIVOT (found FOR problem IN (bad_date, wrong_season, no_side, bad_result, no_name, missing_stat))
WHERE found
