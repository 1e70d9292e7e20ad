-- The lines that are not return-only games.
SELECT stat_id, player_id, position, season, week, offense_total, return_total
FROM ({{offensive_lines}})
