-- The rows of an enclosing `games` that have a label, with what is known of the game behind it.
SELECT *,
    lead(ppr_points) OVER career AS next_week_ppr_points,
    lead(stat_id) OVER career AS next_stat_id,
    lead(season) OVER career AS next_season,
    lead(week) OVER career AS next_week
FROM games
WINDOW career AS (PARTITION BY position, player_id ORDER BY season, week, stat_id)
QUALIFY next_week_ppr_points IS NOT NULL
