import math

import pytest
from pyspark.sql.functions import col

from downfield.columns import LABEL, MOMENTUM, MissingColumnError
from downfield.operators import careers
from tests.support.compare import assert_same_rows, values

GAME_SCHEMA = "player_id string, season int, week int, ppr_points double"
ORDER_COLUMNS = ("player_id", "season", "week")


@pytest.fixture
def season_of(table):
    """Return a factory that builds one player's season from scores, in reverse week order."""

    def make_season(*scores):
        return table(
            GAME_SCHEMA,
            *reversed([("A", 2024, week, score) for week, score in enumerate(scores)]),
        )

    return make_season


def test_labels_are_partitioned_by_player(table):
    games = table(
        GAME_SCHEMA,
        ("B", 2024, 2, 15.0),
        ("A", 2024, 3, 30.0),
        (None, 2024, 1, 1.0),
        ("A", 2024, 1, 10.0),
        ("B", 2024, 1, 5.0),
        (None, 2024, 2, 2.0),
        ("A", 2024, 2, 20.0),
    )

    assert values(careers.add_label(games), LABEL, *ORDER_COLUMNS) == [
        2,
        None,
        20,
        30,
        None,
        15,
        None,
    ]


def test_labels_and_lags_span_week_gaps_and_seasons(table):
    games = table(
        GAME_SCHEMA, ("A", 2023, 17, 10.0), ("A", 2024, 1, 20.0), ("A", 2024, 5, 30.0)
    )

    assert values(careers.add_label(games), LABEL, *ORDER_COLUMNS) == [20, 30, None]
    assert values(careers.add_lags(games), "ppr_points_prev_week", *ORDER_COLUMNS) == [
        None,
        10,
        20,
    ]


@pytest.mark.parametrize("absent", ["player_id", "season", "week", "ppr_points"])
def test_add_label_reports_missing_column(season_of, absent):
    with pytest.raises(MissingColumnError, match=absent):
        careers.add_label(season_of(1.0).drop(absent))


@pytest.mark.parametrize(
    ("schema", "player"),
    [
        ("gsis_id string, player_id string", "player_id"),
        ("player_name string, gsis_id string", "gsis_id"),
        ("player_name string", "player_name"),
    ],
)
def test_player_column_is_resolved_in_priority_order(table, schema, player):
    assert careers.resolve_player_column(table(schema)) == player


def test_unlabelled_games_are_dropped(table):
    games = table(f"{LABEL} double", (10.0,), (None,), (5.0,))

    assert values(careers.drop_unlabelled(games), LABEL) == [10, 5]


def test_rolling_means_exclude_current_game(season_of):
    result = careers.add_rolling_means(
        season_of(10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0)
    )

    assert result.columns[4:] == [
        "ppr_points_rolling_3",
        "ppr_points_rolling_5",
        MOMENTUM,
    ]
    assert values(result, "ppr_points_rolling_3", "week") == [
        None,
        10,
        15,
        20,
        30,
        40,
        50,
    ]
    assert values(result, "ppr_points_rolling_5", "week") == [
        None,
        10,
        15,
        20,
        25,
        30,
        40,
    ]
    assert values(result, MOMENTUM, "week") == [None, 0, 5, 10, 10, 10, 10]


def test_nulls_count_toward_rolling_window_size(season_of):
    result = careers.add_rolling_means(
        season_of(10.0, None, 30.0, None, None, None, 70.0)
    )

    assert values(result, "ppr_points_rolling_3", "week") == [
        None,
        10,
        10,
        20,
        30,
        30,
        None,
    ]


def test_nan_propagates_only_within_rolling_window(season_of):
    result = careers.add_rolling_means(season_of(math.nan, 1.0, 1.0, 1.0, 1.0))

    means = values(result, "ppr_points_rolling_3", "week")
    assert list(map(math.isnan, means[1:])) == [True, True, True, False]


def test_tied_games_without_ids_are_ordered_deterministically(table):
    tied_rows = [("A", 2024, 1, float(points)) for points in range(8)]

    assert_same_rows(
        careers.add_label(table(GAME_SCHEMA, *tied_rows)),
        careers.add_label(table(GAME_SCHEMA, *reversed(tied_rows)).repartition(3)),
    )


def test_selects_latest_regular_season_game_before_cutoff(table):
    games = table(
        "player_id string, season int, week int, season_type string",
        ("A", 2024, 5, "REG"),
        ("A", 2024, 6, "REG"),
        ("B", 2023, 18, "REG"),
        ("B", 2023, 19, "POST"),
        ("C", 2025, 1, "REG"),
    )

    def get_latest_before_cutoff(df):
        return careers.latest_games(careers.regular_season_before(df, 2024, 6))

    assert values(get_latest_before_cutoff(games), "week", "player_id") == [5, 18]
    assert values(
        get_latest_before_cutoff(games.drop("season_type")), "week", "player_id"
    ) == [5, 19]


def test_as_of_lookup_returns_latest_game_before_each_target_week(table):
    games = table(
        GAME_SCHEMA, ("A", 2022, 3, 1.0), ("A", 2022, 9, 2.0), ("A", 2024, 2, 3.0)
    )
    target_weeks = [(2024, 3), (2022, 3), (2024, 1), (2024, 2)]

    result = careers.latest_games_as_of(games, target_weeks, ["ppr_points"])

    assert sorted(
        result.select("target_season", "target_week", "ppr_points").collect()
    ) == [
        (2024, 1, 2.0),
        (2024, 2, 2.0),
        (2024, 3, 3.0),
    ]


@pytest.mark.parametrize(
    ("count", "weeks"), [(1, [4, 5]), (2, [2, 3, 4, 5]), (4, list(range(6)))]
)
def test_career_tail_extends_back_to_nth_last_qualifying_game(season_of, count, weeks):
    games = season_of(None, 1.0, 2.0, None, 4.0, None)

    tail = careers.career_tails(games, count, col("ppr_points").isNotNull())

    assert values(tail, "week", "week") == weeks
