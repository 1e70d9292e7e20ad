-- Archive lines, once per position of their player.
SELECT line_id, gsis_id, season, week, team, position
FROM archive_stats JOIN ({{distinct_player_positions}}) USING (gsis_id)
