-- Each line with the previous game's points and usage.
SELECT stat_id, player_id, season, week,
    lag(ppr_points) OVER career AS ppr_points_prev_week,
    lag(rec) OVER career AS rec_prev_week,
    lag(targets) OVER career AS targets_prev_week,
    lag(rec_yds) OVER career AS rec_yds_prev_week,
    lag(rec_td) OVER career AS rec_td_prev_week,
    lag(target_share) OVER career AS target_share_prev_week,
    lag(air_yards_share) OVER career AS air_yards_share_prev_week,
    lag(wopr) OVER career AS wopr_prev_week,
    lag(receiving_air_yards) OVER career AS receiving_air_yards_prev_week
FROM ({{scored_lines}})
WINDOW career AS (PARTITION BY player_id ORDER BY season, week, stat_id)
