-- The rows of an enclosing `frame`, scored by the ridge model that is tuned on it.
WITH cells AS ({{feature_values}})
SELECT stat_id, opp_id, player_id, season, week, team, split, actual, alpha,
    any_value(intercept) + list_sum(list(coefficient * z ORDER BY feature)) AS prediction
FROM cells JOIN ({{ridge_coefficients}}) USING (feature)
WHERE is_best GROUP BY ALL
