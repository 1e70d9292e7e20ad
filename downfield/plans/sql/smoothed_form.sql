-- Exponentially smoothed points, folded afresh over each row's earlier scores.
WITH histories AS (
    SELECT *, list(ppr_points) FILTER (ppr_points IS NOT NULL) OVER so_far AS scores
    FROM ({{training_games}})
    WINDOW so_far AS (
        PARTITION BY player_id ORDER BY season, week, stat_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT stat_id, player_id, season, week,
    list_reduce(nullif(scores, []), lambda form, points: points / 2 + form / 2) AS points_smooth_3,
    list_reduce(nullif(scores, []), lambda form, points: points / 3 + form * 2 / 3)
        AS points_smooth_5
FROM histories
