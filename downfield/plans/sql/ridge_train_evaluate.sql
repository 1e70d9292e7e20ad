-- The errors of the chosen ridge model on each split.
SELECT split, alpha, {{error_measures}} FROM ({{ridge_predictions}}) GROUP BY ALL
