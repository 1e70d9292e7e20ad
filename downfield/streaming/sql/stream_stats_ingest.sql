-- The outcome of each receiver line.
SELECT stat_id, player_id, season, week,
    CASE
        WHEN player_id IS NULL THEN 'null_player'
        WHEN ppr_points IS NULL THEN 'unscorable'
        ELSE 'accepted'
    END AS outcome,
    ppr_points
FROM ({{offensive_lines}}) WHERE position = 'WR'
