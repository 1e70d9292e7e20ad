-- The ridge fits of the model frame.
WITH frame AS ({{model_frame}}), cells AS ({{feature_values}})
FROM ({{ridge_coefficients}})
