-- The box scores, unchanged.
SELECT * FROM player_stats
