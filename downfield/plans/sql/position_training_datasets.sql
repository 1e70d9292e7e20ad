-- The training tables of three positions.
WITH games AS (SELECT * FROM ({{offensive_lines}}) WHERE position IN ('WR', 'TE', 'RB')),
    kept AS ({{full_season_games}})
{{feature_rows}}
