-- Each model row's label and prediction.
SELECT * EXCLUDE (team, alpha) FROM ({{ridge_predictions}})
