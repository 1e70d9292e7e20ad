-- The feature rows of an enclosing `kept`, which holds games and their labels.
SELECT position, stat_id, player_id, player_name, player_display_name,
    season, week, season_type, team, opponent_team,
    (team = home_team)::TINYINT AS is_home,
    coalesce(contains(lower(roof), 'dome'), false)::TINYINT AS is_dome,
    spread_line, total_line, temp, wind, ppr_points,
    lag(ppr_points) OVER career AS ppr_points_prev_week,
    lag(ppr_points) OVER career - avg(ppr_points) OVER last_3 AS ppr_points_minus_roll3,
    lag(rec) OVER career AS rec_prev_week,
    lag(targets) OVER career AS targets_prev_week,
    lag(rec_yds) OVER career AS rec_yds_prev_week,
    lag(rec_td) OVER career AS rec_td_prev_week,
    lag(target_share) OVER career AS target_share_prev_week,
    lag(air_yards_share) OVER career AS air_yards_share_prev_week,
    lag(wopr) OVER career AS wopr_prev_week,
    lag(receiving_air_yards) OVER career AS receiving_air_yards_prev_week,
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
    next_week_ppr_points
FROM kept
LEFT JOIN (SELECT * EXCLUDE (season, week) FROM ({{first_listings}})) USING (game_id)
WINDOW career AS (PARTITION BY position, player_id ORDER BY season, week, stat_id),
    last_3 AS (career ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    last_5 AS (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
