-- The spread of a receiver's earlier scores.
SELECT stat_id, player_id, season, week,
    min(ppr_points) OVER recent AS points_min_5,
    max(ppr_points) OVER recent AS points_max_5,
    stddev_samp(ppr_points) OVER recent AS points_sd_5,
    count(ppr_points) OVER so_far AS career_games,
    avg(ppr_points) OVER so_far AS career_mean,
    stddev_samp(ppr_points) OVER so_far AS career_sd
FROM ({{training_games}})
WINDOW career AS (PARTITION BY player_id ORDER BY season, week, stat_id),
    recent AS (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
    so_far AS (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
