-- The split of each line whose season has one.
SELECT stat_id, player_id, season, week, split
FROM player_stats JOIN ({{season_splits}}) USING (season)
