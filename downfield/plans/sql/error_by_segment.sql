-- Test errors by player, team and week, and overall.
WITH members AS (
    SELECT prediction - actual AS miss,
        unnest(['player', 'team', 'week', 'all']) AS segment,
        unnest([player_id, team, week::VARCHAR, 'all']) AS segment_value
    FROM ({{ridge_predictions}}) WHERE split = 'test'
)
SELECT segment, segment_value, count(*) AS row_count,
    avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM members GROUP BY ALL
