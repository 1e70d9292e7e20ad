-- The modelling table without what is neither id, feature nor label.
SELECT * EXCLUDE (season_type) FROM ({{modelling_dataset}})
