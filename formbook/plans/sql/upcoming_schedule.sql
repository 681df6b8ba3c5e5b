SELECT * FROM $current_listings WHERE game_date >= DATE '2025-12-01'
