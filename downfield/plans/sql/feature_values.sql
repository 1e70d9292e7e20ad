-- An enclosing `frame` of model rows as one row per feature, raw and standardised by train.
WITH cells AS (
    SELECT stat_id, opp_id, player_id, season, week, team, split,
        next_week_ppr_points AS actual, feature, cell
    FROM frame
    UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (
        stat_id, opp_id, player_id, player_name, player_display_name,
        season, week, team, opponent_team, split, next_week_ppr_points
    ))))
),
scales AS (
    SELECT feature, avg(cell) AS centre, if(min(cell) = max(cell), 1, stddev_pop(cell)) AS scale
    FROM cells WHERE split = 'train' GROUP BY feature
)
SELECT *, (cell - centre) / scale AS z FROM cells JOIN scales USING (feature)
