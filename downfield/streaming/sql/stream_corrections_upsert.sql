-- The corrected lines, each with the correction it stands on.
SELECT stat_id, correction_id, player_id, position, season, week, team,
    targets, receptions, receiving_yards, receiving_tds, published_at
FROM ({{merge_stat_corrections}})
LEFT JOIN (SELECT stat_id, correction_id FROM ({{winning_corrections}})) USING (stat_id)
