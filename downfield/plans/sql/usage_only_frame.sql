-- The model frame without expected production.
SELECT * EXCLUDE (season_type), 0 AS opp_id
FROM ({{usage_features}}) JOIN ({{season_splits}}) USING (season)
WHERE isfinite(COLUMNS(* EXCLUDE (
    player_id, player_name, player_display_name, season_type, team, opponent_team, split
))::DOUBLE)
