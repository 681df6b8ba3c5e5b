WITH games AS $dated_master
SELECT * FROM $labelled_games
