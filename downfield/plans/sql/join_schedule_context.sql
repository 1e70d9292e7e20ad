-- Each line with its game's context.
SELECT stat_id, game_id, team, game.* EXCLUDE (game_id),
    (team = home_team)::TINYINT AS is_home,
    coalesce(contains(lower(roof), 'dome'), false)::TINYINT AS is_dome
FROM player_stats LEFT JOIN ({{dedupe_schedule}}) game USING (game_id)
