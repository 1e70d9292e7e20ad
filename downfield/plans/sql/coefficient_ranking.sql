-- The 20 largest coefficients of the chosen model.
SELECT row_number() OVER (ORDER BY abs(coefficient) DESC, feature)::INTEGER AS rank,
    feature, abs(coefficient) AS abs_coefficient
FROM ({{ridge_models}}) WHERE is_best QUALIFY rank <= 20
