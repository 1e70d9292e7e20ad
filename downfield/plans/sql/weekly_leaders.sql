-- The 25 best receiver games of each week.
SELECT season, week,
    row_number() OVER (PARTITION BY season, week ORDER BY tenths DESC, stat_id)::INTEGER AS rank,
    stat_id, player_id, player_display_name, team, ppr_points
FROM ({{weekly_games}}) QUALIFY rank <= 25
