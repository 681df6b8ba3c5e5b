SELECT model_name, game_id, forecast_id, g.game_date, p_home, if(p_home > 0.5, 1, 0) AS predicted,
  home_win, if(predicted = home_win, 1, 0) AS correct
FROM $newest_forecasts JOIN $label_clean_games g USING (game_id)
