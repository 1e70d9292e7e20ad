"""Explicit schemas for the source feeds.

Batch jobs infer a table's schema from its files, but streaming reads need it before files arrive.
"""

_BOX_SCORE_SCHEMA = """
    stat_id bigint, player_id string, player_name string, player_display_name string,
    position string, position_group string, headshot_url string,
    season int, week int, season_type string, game_id string, team string, opponent_team string,
    completions bigint, attempts bigint, passing_yards bigint, passing_tds bigint, pacr double,
    carries bigint, rushing_yards bigint, rushing_tds bigint, rushing_fumbles bigint,
    rushing_fumbles_lost bigint, rushing_first_downs bigint, rushing_epa double,
    rushing_2pt_conversions bigint,
    receptions bigint, targets bigint, receiving_yards bigint, receiving_tds bigint,
    receiving_fumbles bigint, receiving_fumbles_lost bigint, receiving_air_yards bigint,
    receiving_yards_after_catch bigint, receiving_first_downs bigint, receiving_epa double,
    receiving_2pt_conversions bigint,
    racr double, adot double, target_share double, air_yards_share double, wopr double,
    lateral_receptions bigint, lateral_rush_yards bigint, lateral_rush_tds bigint,
    kickoff_return_yards bigint, kickoff_return_tds bigint,
    punt_return_yards bigint, punt_return_tds bigint,
    lateral_return_yards bigint, lateral_return_tds bigint,
    published_at timestamp
"""

_OPPORTUNITY_SCHEMA = """
    opp_id bigint, player_id string, season int, week int, posteam string, projection_model string,
    rec_attempt bigint, rush_attempt bigint,
    expected_receptions double, expected_yards double, expected_tds double,
    rec_fantasy_points_exp double, rush_fantasy_points_exp double, fantasy_points_exp double,
    max_air_yards bigint, opportunity_share double, proj_snaps double,
    note string, published_at timestamp
"""

_INJURY_REPORT_SCHEMA = """
    report_id bigint, gsis_id string, season int, week int, team string, position string,
    full_name string, report_primary_injury string, report_status string, practice_status string,
    date_modified timestamp, note string
"""

SCHEMAS = {
    "player_stats": _BOX_SCORE_SCHEMA,
    "stat_corrections": f"correction_id bigint, is_void boolean, {_BOX_SCORE_SCHEMA}",
    "ff_opportunity": _OPPORTUNITY_SCHEMA,
    "injuries": _INJURY_REPORT_SCHEMA,
}
