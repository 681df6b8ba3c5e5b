SELECT model_name, game_id, game_date, visitor_name AS visitor, home_name AS home,
  printf('%.1f', p_home * 100)::DOUBLE AS home_win_pct,
  if(p_home > 0.5, home_name, visitor_name) AS predicted_winner
FROM $newest_forecasts
