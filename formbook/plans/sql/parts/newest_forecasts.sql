-- Each model's newest usable forecast of every game.
SELECT * FROM forecast_archive
WHERE game_id IS NOT NULL AND p_home BETWEEN 0 AND 1 AND NOT isnan(p_home)
QUALIFY row_number() OVER (PARTITION BY model_name, game_id ORDER BY forecast_id DESC) = 1
