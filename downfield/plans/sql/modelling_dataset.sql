-- The feature table of 2015-2024 with expected production.
SELECT stat_id, opp_id,
    features.* EXCLUDE (stat_id, next_week_ppr_points),
    metrics.* EXCLUDE (opp_id, player_id, season, week),
    next_week_ppr_points
FROM ({{usage_features}}) features
LEFT JOIN ({{select_opportunity_columns}}) metrics USING (player_id, season, week)
