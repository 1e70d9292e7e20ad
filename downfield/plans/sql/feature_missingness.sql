-- Per season and feature, the rows that lack it, and those that lack nothing else.
WITH cells AS (
    SELECT season, feature, NOT coalesce(isfinite(cell), false) AS is_missing,
        sum(is_missing::INTEGER) OVER (PARTITION BY stat_id, opp_id) AS gaps
    FROM ({{modelling_dataset}})
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (
        stat_id, opp_id, player_id, player_name, player_display_name,
        season, week, season_type, team, opponent_team, next_week_ppr_points
    ))))
)
SELECT season, feature, count(*) AS row_count,
    count(*) FILTER (is_missing) AS missing_rows,
    count(*) FILTER (is_missing AND gaps = 1) AS sole_cause_rows
FROM cells GROUP BY ALL
