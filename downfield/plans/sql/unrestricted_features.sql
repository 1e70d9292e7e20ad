-- The feature table of wide receivers without a minimum of games.
WITH games AS (SELECT * FROM ({{offensive_lines}}) WHERE position = 'WR'),
    kept AS ({{labelled_games}})
SELECT * EXCLUDE (position) FROM ({{feature_rows}})
