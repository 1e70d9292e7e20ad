-- The player-seasons with at least four lines.
SELECT player_id, season, count(*) AS games
FROM player_stats WHERE player_id IS NOT NULL GROUP BY ALL HAVING games >= 4
