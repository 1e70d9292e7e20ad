-- One build over all seasons, marking the rows that a build up to 2024 lacks.
WITH all_lines AS (FROM player_stats),
first_table AS (
    WITH player_stats AS (FROM all_lines WHERE season <= 2024) FROM ({{unrestricted_features}})
)
SELECT *, stat_id NOT IN (SELECT stat_id FROM first_table) AS is_new
FROM ({{unrestricted_features}})
