-- Test rows in a 20 by 20 grid of actual against predicted points.
WITH ranged AS (
    SELECT *, min(actual) OVER () AS low, max(actual) OVER () AS high,
        if(high = low, 'infinity'::DOUBLE, high - low) AS width
    FROM ({{ridge_predictions}}) WHERE split = 'test'
)
SELECT least(greatest(floor(20 * (actual - low) / width + 1e-9), 0), 19)::INTEGER AS actual_bin,
    least(greatest(floor(20 * (prediction - low) / width + 1e-9), 0), 19)::INTEGER AS predicted_bin,
    count(*) AS row_count, avg(actual) AS mean_actual, avg(prediction) AS mean_prediction,
    low AS range_min, high AS range_max
FROM ranged GROUP BY ALL
