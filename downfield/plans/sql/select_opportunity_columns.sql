-- The keys and metrics of the expected-production source.
SELECT opp_id, player_id, season, week,
    expected_receptions, expected_yards, expected_tds, rec_fantasy_points_exp,
    rush_fantasy_points_exp, fantasy_points_exp, max_air_yards, opportunity_share
FROM ff_opportunity
