-- Each player's last regular-season row before week 6 of 2024, if it has history.
WITH latest AS (
    SELECT * EXCLUDE (next_week_ppr_points) FROM ({{filter_before_cutoff}})
    QUALIFY row_number() OVER (
        PARTITION BY player_id ORDER BY season DESC, week DESC, stat_id DESC, opp_id DESC
    ) = 1
)
SELECT * FROM latest WHERE COLUMNS('_rolling_3$') IS NOT NULL
