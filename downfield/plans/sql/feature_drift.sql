-- The mean and spread of each standardised feature, per season.
WITH frame AS ({{model_frame}})
SELECT season, feature, count(*) AS row_count, avg(z) AS mean_shift, stddev_pop(z) AS spread_ratio
FROM ({{feature_values}}) GROUP BY ALL
