-- The lines of player-seasons with at least four.
SELECT stat_id, player_id, season, week
FROM player_stats JOIN ({{count_games}}) USING (player_id, season)
