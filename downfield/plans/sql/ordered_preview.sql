-- The first five lines by player, season and week.
SELECT * FROM player_stats ORDER BY player_id NULLS FIRST, season, week, stat_id LIMIT 5
