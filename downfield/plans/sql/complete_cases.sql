-- The rows of the modelling table whose features and label are all finite.
SELECT * FROM ({{modelling_dataset}})
WHERE isfinite(COLUMNS(* EXCLUDE (
    player_id, player_name, player_display_name, season_type, team, opponent_team
))::DOUBLE)
