-- Two independent builds, each from tables cut to its seasons.
WITH all_lines AS (FROM player_stats), all_listings AS (FROM schedules)
SELECT 'training' AS dataset, * FROM (
    WITH player_stats AS (FROM all_lines WHERE season BETWEEN 2021 AND 2024),
        schedules AS (FROM all_listings WHERE season BETWEEN 2021 AND 2024)
    FROM ({{unrestricted_features}})
)
UNION ALL
SELECT 'evaluation', * FROM (
    WITH player_stats AS (FROM all_lines WHERE season = 2025),
        schedules AS (FROM all_listings WHERE season = 2025)
    FROM ({{unrestricted_features}})
)
