-- Every receiver's projection from the newest regular-season game.
WITH model AS (SELECT * FROM ({{ridge_models}}) WHERE is_best),
latest AS (
    SELECT * EXCLUDE (opp_id)
    FROM ({{unlabelled_features}})
    LEFT JOIN ({{select_opportunity_columns}}) USING (player_id, season, week)
    WHERE season_type = 'REG'
    QUALIFY row_number() OVER (
        PARTITION BY player_id ORDER BY season DESC, week DESC, stat_id DESC, opp_id DESC
    ) = 1
)
{{projected_rows}}
