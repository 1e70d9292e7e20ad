-- The lines that have a label.
SELECT * FROM ({{next_game_target}}) WHERE next_week_ppr_points IS NOT NULL
