-- The fit with a penalty of 1, on the standardised and on the raw scale.
WITH model AS (SELECT * FROM ({{ridge_models}}) WHERE alpha = 1)
SELECT feature AS term, coefficient, coefficient / scale AS raw_coefficient FROM model
UNION ALL
SELECT 'intercept', max(intercept), max(intercept) - sum(coefficient * centre / scale) FROM model
