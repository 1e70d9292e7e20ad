-- The context of the game being predicted.
WITH game_days AS (
    SELECT game_id, floor(epoch(kickoff_at) / 86400)::INTEGER AS utc_day FROM ({{first_listings}})
)
SELECT game.stat_id, game.player_id, game.season, game.week, next_season, next_week,
    upcoming.game_id AS next_game_id,
    upcoming.is_home AS next_is_home,
    upcoming.is_dome AS next_is_dome,
    upcoming.spread_line AS next_spread_line,
    upcoming.total_line AS next_total_line,
    next_day.utc_day - this_day.utc_day AS rest_days
FROM ({{training_games}}) game
JOIN ({{join_schedule_context}}) upcoming ON upcoming.stat_id = game.next_stat_id
LEFT JOIN game_days this_day ON this_day.game_id = game.game_id
LEFT JOIN game_days next_day ON next_day.game_id = upcoming.game_id
