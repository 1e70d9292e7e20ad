-- Each penalty's coefficients and intercept.
WITH models AS ({{ridge_models}})
SELECT alpha, feature AS term, coefficient, validation_rmse, is_best FROM models
UNION
SELECT alpha, 'intercept', intercept, validation_rmse, is_best FROM models
