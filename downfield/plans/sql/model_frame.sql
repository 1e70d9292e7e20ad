-- Complete rows with their split.
SELECT stat_id, opp_id, player_id, player_name, player_display_name,
    season, week, team, opponent_team, split,
    complete.* EXCLUDE (
        stat_id, opp_id, player_id, player_name, player_display_name,
        season, week, season_type, team, opponent_team
    )
FROM ({{complete_cases}}) complete
JOIN ({{season_splits}}) USING (season)
