-- Season totals of the training table before and after corrections.
WITH as_landed AS ({{training_dataset}}),
runs AS (
    SELECT 'first' AS run, * FROM as_landed
    UNION ALL SELECT 'again', * FROM as_landed
    UNION ALL SELECT 'fresh', * FROM ({{refresh_training_dataset}})
)
SELECT run, season, count(*) AS row_count, count(DISTINCT player_id) AS player_count,
    sum(next_week_ppr_points) AS label_sum
FROM runs GROUP BY ALL
