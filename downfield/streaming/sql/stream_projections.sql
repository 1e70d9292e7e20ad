-- Every receiver's usage-only projection from the newest regular-season game.
WITH frame AS ({{usage_only_frame}}),
cells AS ({{feature_values}}),
model AS (SELECT * FROM ({{ridge_coefficients}}) WHERE is_best),
latest AS (
    SELECT * FROM ({{unlabelled_features}}) WHERE season_type = 'REG'
    QUALIFY row_number() OVER (
        PARTITION BY player_id ORDER BY season DESC, week DESC, stat_id DESC
    ) = 1
)
SELECT player_id, stat_id, season, week, prediction FROM ({{projected_rows}})
