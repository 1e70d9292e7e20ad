-- The errors of four simple forecasts on each split.
WITH forecasts AS (
    SELECT split, next_week_ppr_points AS actual,
        avg(next_week_ppr_points) FILTER (split = 'train') OVER () AS train_mean,
        ppr_points AS last_game,
        ppr_points_rolling_3 AS rolling_3,
        ppr_points_rolling_5 AS rolling_5
    FROM ({{model_frame}})
)
SELECT forecast, split, {{error_measures}}
FROM forecasts
UNPIVOT INCLUDE NULLS (prediction FOR forecast IN (train_mean, last_game, rolling_3, rolling_5))
GROUP BY ALL
