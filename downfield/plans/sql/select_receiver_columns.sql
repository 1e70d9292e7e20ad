-- The columns that matter for a receiver.
SELECT stat_id, player_id, player_name, player_display_name, position, position_group,
    headshot_url, season, week, season_type, game_id, team, opponent_team,
    targets, receptions, receiving_yards, receiving_tds, receiving_fumbles, receiving_fumbles_lost,
    receiving_air_yards, receiving_yards_after_catch, receiving_first_downs, receiving_epa,
    receiving_2pt_conversions, target_share, air_yards_share, wopr, adot, pacr, racr,
    carries, rushing_yards, rushing_tds, rushing_fumbles, rushing_fumbles_lost,
    rushing_first_downs, rushing_epa, rushing_2pt_conversions,
    lateral_receptions, lateral_rush_yards, lateral_rush_tds,
    lateral_return_yards, lateral_return_tds,
    kickoff_return_yards, kickoff_return_tds, punt_return_yards, punt_return_tds
FROM player_stats
