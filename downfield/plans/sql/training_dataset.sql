-- The labelled feature table of wide receivers.
WITH kept AS ({{training_games}})
SELECT * EXCLUDE (position) FROM ({{feature_rows}})
