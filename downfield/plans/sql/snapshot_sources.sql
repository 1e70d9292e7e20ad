-- What each snapshot holds, per season.
WITH seasonal AS (
    SELECT 'player_stats' AS source, season FROM player_stats
    UNION ALL SELECT 'schedules', season FROM schedules
    UNION ALL SELECT 'injuries', season FROM injuries
    UNION ALL SELECT 'ff_opportunity', season FROM ff_opportunity
),
held AS (
    SELECT source, source || if(season = 2025, '_2025', '_2021-2022-2023-2024') AS snapshot,
        season, count(*) AS row_count
    FROM seasonal WHERE season BETWEEN 2021 AND 2025 GROUP BY ALL
    UNION ALL
    SELECT 'players', 'players', NULL, count(*) FROM players
),
widths AS (
    SELECT table_name AS source, count(*)::INTEGER AS column_count
    FROM information_schema.columns GROUP BY ALL
)
SELECT snapshot, season, row_count, column_count FROM held JOIN widths USING (source)
