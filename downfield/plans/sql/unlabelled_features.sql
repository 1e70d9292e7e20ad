-- The features of every identified receiver's games, whether or not they have a label.
WITH kept AS (
    SELECT *, NULL AS next_week_ppr_points FROM ({{offensive_lines}})
    WHERE position = 'WR' AND player_id IS NOT NULL
)
SELECT * EXCLUDE (position, next_week_ppr_points) FROM ({{feature_rows}})
