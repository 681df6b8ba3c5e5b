WITH numbers AS (
  SELECT try_cast(COLUMNS(lambda c: NOT regexp_matches(c, 'name|date|flag')) AS DOUBLE)
  FROM $build_model_data
), filled AS (
  SELECT coalesce(COLUMNS(*), 0) FROM numbers
)
SELECT feature,
  if(regexp_matches(feature, '_roll_|_streak_|rest_days|is_b2b|rest_3plus'), 1, 0) AS is_pregame,
  count(*) AS pairs,
  if(min(value) < max(value) AND min(home_win) < max(home_win), corr(value, home_win), NULL)
    AS correlation
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (home_win)) INTO NAME feature VALUE value)
GROUP BY feature
