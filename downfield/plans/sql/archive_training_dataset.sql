-- The training table of the archive, with positions from the register.
WITH games AS (
    SELECT *, line_id AS stat_id, gsis_id AS player_id, 'WR' AS position, receiving_tds AS rec_td,
        rec + 1e-1 * rec_yds + 6 * receiving_tds AS ppr_points
    FROM archive_stats
    WHERE gsis_id IN (SELECT gsis_id FROM players WHERE pos = 'WR')
        AND NOT (
            coalesce(kickoff_return_yards, 0) + coalesce(punt_return_yards, 0) > 0
            AND coalesce(targets, 0) + coalesce(rec, 0) + coalesce(receptions, 0) <= 0
        )
)
SELECT line_id, gsis_id, player_name, season, week, team, ppr_points,
    lag(ppr_points) OVER career AS ppr_points_prev_week,
    lag(ppr_points) OVER career - avg(ppr_points) OVER last_3 AS ppr_points_minus_roll3,
    lag(rec) OVER career AS rec_prev_week,
    lag(targets) OVER career AS targets_prev_week,
    lag(rec_yds) OVER career AS rec_yds_prev_week,
    lag(rec_td) OVER career AS rec_td_prev_week,
    avg(ppr_points) OVER last_3 AS ppr_points_rolling_3,
    avg(ppr_points) OVER last_5 AS ppr_points_rolling_5,
    avg(rec_yds) OVER last_3 AS rec_yds_rolling_3,
    avg(rec_yds) OVER last_5 AS rec_yds_rolling_5,
    avg(targets) OVER last_3 AS targets_rolling_3,
    avg(targets) OVER last_5 AS targets_rolling_5,
    next_week_ppr_points
FROM ({{full_season_games}})
WINDOW career AS (PARTITION BY player_id ORDER BY season, week, stat_id),
    last_3 AS (career ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    last_5 AS (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
