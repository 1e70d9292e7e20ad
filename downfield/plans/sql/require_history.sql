-- The rows of the modelling table that have all their three-game means.
SELECT * FROM ({{modelling_dataset}}) WHERE COLUMNS('_rolling_3$') IS NOT NULL
