-- Each line with every expected-production row of its player and week.
SELECT stat_id, player_id, season, week, metrics.* EXCLUDE (player_id, season, week)
FROM player_stats LEFT JOIN ({{select_opportunity_columns}}) metrics USING (player_id, season, week)
