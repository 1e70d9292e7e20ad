-- Regular-season rows from before week 6 of 2024.
SELECT * FROM ({{modelling_dataset}}) WHERE season_type = 'REG' AND (season, week) < (2024, 6)
