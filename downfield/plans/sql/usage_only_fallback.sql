-- The errors of ridge without expected production.
WITH frame AS ({{usage_only_frame}})
SELECT split, alpha, 31 AS feature_count, {{error_measures}}
FROM ({{tuned_predictions}}) GROUP BY ALL
