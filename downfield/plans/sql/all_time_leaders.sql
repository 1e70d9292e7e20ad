-- The 25 best receiver games of all seasons.
SELECT row_number() OVER (ORDER BY tenths DESC, stat_id)::INTEGER AS rank,
    season, week, stat_id, player_id, player_display_name, team, ppr_points
FROM ({{weekly_games}}) QUALIFY rank <= 25
