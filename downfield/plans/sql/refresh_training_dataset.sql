-- The training table built afresh from the corrected lines.
WITH corrected AS ({{merge_stat_corrections}})
FROM (WITH player_stats AS (FROM corrected) FROM ({{training_dataset}}))
