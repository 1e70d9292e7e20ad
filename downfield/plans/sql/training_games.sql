-- The lines behind the rows of the training table.
WITH games AS (SELECT * FROM ({{offensive_lines}}) WHERE position = 'WR')
{{full_season_games}}
