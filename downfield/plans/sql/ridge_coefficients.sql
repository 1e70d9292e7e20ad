-- Ridge fits of an enclosing `cells` of feature values, one per penalty, with the best marked.
-- The normal equations are solved by Gauss-Jordan elimination; column 0 is their right-hand side.
WITH RECURSIVE places AS (
    SELECT feature, row_number() OVER (ORDER BY feature) AS place,
        any_value(centre) AS centre, any_value(scale) AS scale
    FROM cells GROUP BY feature
),
train AS (
    SELECT stat_id, opp_id, actual, place, z
    FROM cells JOIN places USING (feature) WHERE split = 'train'
),
products AS (
    SELECT a.place AS i, b.place AS j, sum(a.z * b.z) AS entry
    FROM train a JOIN train b USING (stat_id, opp_id) GROUP BY ALL
    UNION ALL
    SELECT place, 0, sum(z * actual) FROM train GROUP BY place
),
elimination AS (
    SELECT alpha, 0 AS done, i, j, entry + if(i = j, alpha, 0) AS entry
    FROM (SELECT *, unnest([1e-1, 1e0, 1e1]) AS alpha FROM products)
    UNION ALL
    SELECT alpha, done + 1, i, j,
        if(i = done + 1, entry / pivot_entry, entry - in_pivot_column * in_pivot_row / pivot_entry)
    FROM (
        SELECT *,
            max(if(i = done + 1 AND j = i, entry, NULL)) OVER (PARTITION BY alpha) AS pivot_entry,
            max(if(j = done + 1, entry, NULL)) OVER (PARTITION BY alpha, i) AS in_pivot_column,
            max(if(i = done + 1, entry, NULL)) OVER (PARTITION BY alpha, j) AS in_pivot_row
        FROM elimination
    )
    WHERE pivot_entry IS NOT NULL
),
fits AS (
    SELECT alpha, feature, centre, scale, entry AS coefficient,
        (SELECT avg(actual) FROM train WHERE place = 1) AS intercept
    FROM elimination JOIN places ON place = i
    WHERE j = 0 AND done = (SELECT count(*) FROM places)
),
misses AS (
    SELECT alpha, any_value(intercept) + sum(coefficient * z) - any_value(actual) AS miss
    FROM cells JOIN fits USING (feature) WHERE split = 'validation' GROUP BY alpha, stat_id, opp_id
),
trials AS (SELECT alpha, sqrt(avg(miss * miss)) AS validation_rmse FROM misses GROUP BY alpha)
SELECT *, dense_rank() OVER (ORDER BY validation_rmse, alpha) = 1 AS is_best
FROM fits JOIN trials USING (alpha)
