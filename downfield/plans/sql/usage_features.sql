-- The feature table of the modelling seasons, before expected production is joined.
WITH all_lines AS (FROM player_stats), all_listings AS (FROM schedules)
FROM (
    WITH player_stats AS (FROM all_lines WHERE season BETWEEN 2015 AND 2024),
        schedules AS (FROM all_listings WHERE season BETWEEN 2015 AND 2024)
    FROM ({{unrestricted_features}})
)
