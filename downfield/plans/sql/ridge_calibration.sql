-- Mean prediction and outcome by decile of the prediction, in each split.
WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY split) AS size,
        row_number() OVER (PARTITION BY split ORDER BY prediction, stat_id, opp_id) - 1 AS below
    FROM ({{ridge_predictions}})
)
SELECT split, (10 * below // size + 1)::INTEGER AS decile, count(*) AS row_count,
    avg(prediction) AS mean_prediction, avg(actual) AS mean_actual
FROM numbered GROUP BY ALL
