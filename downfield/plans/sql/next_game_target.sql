-- Each line with the points of the player's next one.
SELECT stat_id, player_id, season, week, ppr_points,
    lead(ppr_points) OVER (PARTITION BY player_id ORDER BY season, week, stat_id)
        AS next_week_ppr_points
FROM ({{scored_lines}})
