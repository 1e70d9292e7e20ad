-- Select-list items that measure `prediction` against `actual`.
count(*) AS row_count,
avg(abs(prediction - actual)) AS mae,
sqrt(avg((prediction - actual) ^ 2)) AS rmse,
CASE WHEN min(actual) < max(actual) THEN 1 - avg((prediction - actual) ^ 2) / var_pop(actual) END
    AS r2
