-- Each receiver game that has a label, with the line that supplies it.
WITH games AS (SELECT * FROM ({{offensive_lines}}) WHERE position = 'WR' AND player_id IS NOT NULL)
SELECT stat_id, player_id, season, week, ppr_points, next_stat_id, next_week_ppr_points
FROM ({{labelled_games}})
