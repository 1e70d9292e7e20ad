import pytest

from downfield.operators import enrich
from tests.support.compare import values

KEY_SCHEMA = "player_id string, season int, week int"


@pytest.fixture
def weekly(table):
    return table(KEY_SCHEMA, ("A", 2024, 1), ("B", 2024, 1), (None, 2024, 1))


def test_game_context_adds_schedule_columns_and_flags(table):
    games = table(
        "line int, game_id string, team string",
        (1, "g1", "KC"),
        (2, "g1", "SF"),
        (3, "g2", "KC"),
        (4, "g2", None),
        (5, "g3", "LV"),
        (6, "unlisted", "KC"),
        (7, None, "KC"),
    )
    schedules = table(
        "game_id string, home_team string, spread_line double, roof string",
        ("g1", "KC", -3.0, "closed"),
        ("g2", "DAL", 2.5, "Retractable DOME"),
        ("g3", "LV", None, None),
    )

    result = enrich.add_game_context(games, schedules)

    assert values(result, "is_home", "line") == [1, 0, 0, None, 1, None, None]
    assert values(result, "is_dome", "line") == [0, 0, 1, 1, 0, 0, 0]
    assert values(result, "spread_line", "line") == [
        -3.0,
        -3.0,
        2.5,
        2.5,
        None,
        None,
        None,
    ]


def test_deduplicate_schedules_keeps_first_record_including_nulls(table):
    schedules = table(
        "schedule_id long, game_id string, temp int, wind int",
        (9, "g", 50, 1),
        (4, "g", None, 7),
        (4, "g", None, 7),
    )

    assert enrich.deduplicate_schedules(schedules, "temp", "wind").collect() == [
        ("g", None, 7)
    ]


def test_game_context_is_noop_without_schedules_or_join_key(table):
    with_game_id = table("game_id string")
    without_game_id = table("team string")

    assert enrich.add_game_context(with_game_id, None) is with_game_id
    assert enrich.add_game_context(with_game_id, without_game_id) is with_game_id
    assert enrich.add_game_context(without_game_id, with_game_id) is without_game_id


def test_add_position_returns_one_row_per_distinct_position(table):
    games = table("player_id string", ("A",), ("B",), ("unregistered",), (None,))
    players = table(
        "gsis_id string, pos string", ("A", "WR"), ("A", "WR"), ("A", "RB"), ("B", None)
    )

    result = enrich.add_position(games, players).orderBy("player_id", "position")

    assert result.collect() == [("A", "RB"), ("A", "WR"), ("B", None)]


def test_add_position_prefers_existing_pos_column_over_lookup(table):
    games = table("player_id string, pos string", ("A", "TE"))

    result = enrich.add_position(
        games, table("gsis_id string, pos string", ("A", "WR"))
    )

    assert values(result, "position") == ["TE"]


def test_add_position_is_noop_if_position_exists_or_lookup_lacks_it(table):
    with_position = table("player_id string, position string")
    without_position = table("player_id string")

    assert (
        enrich.add_position(with_position, table("gsis_id string, pos string"))
        is with_position
    )
    assert (
        enrich.add_position(without_position, table("gsis_id string"))
        is without_position
    )


@pytest.mark.parametrize(
    ("numeric", "picked"),
    [
        (["expected_yards", "other", "Fantasy_exp"], ["expected_yards", "Fantasy_exp"]),
        (["yards", "max_yards"], ["max_yards"]),
        ([f"proj{i}" for i in range(10)], [f"proj{i}" for i in range(8)]),
        ([f"stat{i}" for i in range(10)], [f"stat{i}" for i in range(8)]),
    ],
)
def test_opportunity_metrics_are_inferred_from_schema(table, numeric, picked):
    fields = ", ".join(f"{name} double" for name in numeric)
    opportunity = table(f"opp_id long, {KEY_SCHEMA}, projection_model string, {fields}")

    assert enrich.find_opportunity_metrics(opportunity) == picked


def test_opportunity_join_keeps_all_matches_and_never_matches_null_keys(table, weekly):
    opportunity = table(
        f"{KEY_SCHEMA}, expected_yards double",
        ("A", 2024, 1, 55.0),
        ("A", 2024, 1, 56.0),
        (None, 2024, 1, 9.0),
    )

    joined = enrich.add_opportunity(weekly, opportunity)

    assert values(joined, "expected_yards", "player_id", "expected_yards") == [
        None,
        55,
        56,
        None,
    ]


def test_opportunity_join_matches_keys_of_different_types(table, weekly):
    opportunity = table(
        "player_id string, season string, week double, xp_ int", ("B", "2024", 1.0, 3)
    )

    assert values(enrich.add_opportunity(weekly, opportunity), "xp_", "player_id") == [
        None,
        None,
        3,
    ]


@pytest.mark.parametrize(
    "schema", ["player_id string, season int, proj int", f"{KEY_SCHEMA}, note string"]
)
def test_add_opportunity_is_noop_if_join_key_or_metrics_are_missing(
    table, weekly, schema
):
    assert enrich.add_opportunity(weekly, table(schema)) is weekly


def test_add_opportunity_does_not_overwrite_existing_columns(table):
    games = table(f"{KEY_SCHEMA}, fantasy_points double", ("A", 2024, 1, 1.0))
    opportunity = table(
        f"{KEY_SCHEMA}, fantasy_points double, proj double", ("A", 2024, 1, 2.0, 3.0)
    )

    assert enrich.add_opportunity(games, opportunity).collect() == [
        ("A", 2024, 1, 1.0, 3.0)
    ]
