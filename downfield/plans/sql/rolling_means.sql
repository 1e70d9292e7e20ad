-- Each line with trailing means and momentum.
SELECT stat_id, player_id, season, week,
    avg(ppr_points) OVER last_3 AS ppr_points_rolling_3,
    avg(ppr_points) OVER last_5 AS ppr_points_rolling_5,
    avg(rec_yds) OVER last_3 AS rec_yds_rolling_3,
    avg(rec_yds) OVER last_5 AS rec_yds_rolling_5,
    avg(targets) OVER last_3 AS targets_rolling_3,
    avg(targets) OVER last_5 AS targets_rolling_5,
    avg(target_share) OVER last_3 AS target_share_rolling_3,
    avg(target_share) OVER last_5 AS target_share_rolling_5,
    avg(air_yards_share) OVER last_3 AS air_yards_share_rolling_3,
    avg(air_yards_share) OVER last_5 AS air_yards_share_rolling_5,
    avg(wopr) OVER last_3 AS wopr_rolling_3,
    avg(wopr) OVER last_5 AS wopr_rolling_5,
    avg(receiving_air_yards) OVER last_3 AS receiving_air_yards_rolling_3,
    avg(receiving_air_yards) OVER last_5 AS receiving_air_yards_rolling_5,
    lag(ppr_points) OVER career - avg(ppr_points) OVER last_3 AS ppr_points_minus_roll3
FROM ({{scored_lines}})
WINDOW career AS (PARTITION BY player_id ORDER BY season, week, stat_id),
    last_3 AS (career ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    last_5 AS (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
