-- Each line's momentum.
SELECT stat_id, player_id, season, week, ppr_points_minus_roll3 FROM ({{rolling_means}})
