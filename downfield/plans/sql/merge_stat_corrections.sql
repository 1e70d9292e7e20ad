-- The box scores after all corrections.
SELECT * FROM player_stats WHERE stat_id NOT IN (SELECT stat_id FROM stat_corrections)
UNION ALL
SELECT * EXCLUDE (correction_id, is_void) FROM ({{winning_corrections}}) WHERE NOT is_void
