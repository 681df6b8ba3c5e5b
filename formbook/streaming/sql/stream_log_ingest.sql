SELECT * EXCLUDE (landed_at, season, season_type) FROM $newest_logs
