-- The slopes of a receiver's recent usage, and mean targets in the season so far.
WITH numbered AS (
    SELECT *, CASE WHEN isfinite(target_share) THEN target_share END AS known_share,
        row_number() OVER (PARTITION BY player_id ORDER BY season, week, stat_id) AS game
    FROM ({{training_games}})
)
SELECT stat_id, player_id, season, week,
    CASE WHEN count(targets) OVER recent > 1 THEN regr_slope(targets, game) OVER recent END
        AS targets_slope_5,
    CASE WHEN count(known_share) OVER recent > 1 THEN regr_slope(known_share, game) OVER recent END
        AS target_share_slope_5,
    avg(targets) OVER season_so_far AS targets_season_mean
FROM numbered
WINDOW recent AS (PARTITION BY player_id ORDER BY game ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
    season_so_far AS (
        PARTITION BY player_id, season ORDER BY game
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
