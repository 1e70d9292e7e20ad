-- Labelled lines in the feature table's layout, with two extra features.
SELECT stat_id, line.player_id, player_name, player_display_name, line.season, line.week,
    season_type, team, opponent_team, ppr_points, targets, carries, next_week_ppr_points
FROM player_stats line JOIN ({{next_game_target}}) USING (stat_id)
