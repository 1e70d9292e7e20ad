-- Wide-receiver lines.
SELECT * FROM player_stats WHERE position = 'WR'
