-- Rows and players left after each stage of the training build.
WITH games AS (SELECT * FROM ({{offensive_lines}}) WHERE position = 'WR'),
survivors AS (
    SELECT 'raw' AS stage, stat_id, player_id, season FROM player_stats
    UNION ALL SELECT 'position', stat_id, player_id, season FROM player_stats WHERE position = 'WR'
    UNION ALL SELECT 'active', stat_id, player_id, season FROM games
    UNION ALL SELECT 'labelled', stat_id, player_id, season FROM ({{labelled_games}})
    UNION ALL SELECT 'min_games', stat_id, player_id, season FROM ({{full_season_games}})
),
listed AS (
    SELECT unnest(['raw', 'position', 'active', 'labelled', 'min_games']) AS stage, season
    FROM (SELECT DISTINCT season FROM player_stats)
)
SELECT stage, season, count(stat_id) AS row_count, count(DISTINCT player_id) AS player_count
FROM listed LEFT JOIN survivors USING (stage, season) GROUP BY ALL
