-- Per test week, the rank correlation of predictions and outcomes, and their shared top 25.
WITH ranked AS (
    SELECT season, week, round(actual * 10) AS tenths,
        rank() OVER (weekly ORDER BY prediction)
            + (count(*) OVER (PARTITION BY season, week, prediction) - 1) / 2 AS by_prediction,
        rank() OVER (weekly ORDER BY tenths)
            + (count(*) OVER (PARTITION BY season, week, tenths) - 1) / 2 AS by_actual,
        row_number() OVER (weekly ORDER BY prediction DESC, stat_id, opp_id) <= 25
            AND row_number() OVER (weekly ORDER BY tenths DESC, stat_id, opp_id) <= 25 AS is_hit
    FROM ({{ridge_predictions}}) WHERE split = 'test'
    WINDOW weekly AS (PARTITION BY season, week)
)
SELECT season, week, count(*) AS row_count,
    if(var_pop(by_prediction) * var_pop(by_actual) > 0, corr(by_prediction, by_actual), NULL)
        AS spearman,
    count(*) FILTER (is_hit) AS top_hits
FROM ranked GROUP BY ALL
