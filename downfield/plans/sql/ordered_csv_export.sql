-- The training table, numbered by player, season, week and line.
SELECT row_number() OVER (ORDER BY player_id, season, week, stat_id) AS record_number, *
FROM ({{training_dataset}})
