"""Slicing spreads a hot key over many tasks and never changes a result."""

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, lit, when, xxhash64

from downfield.columns import LABEL
from downfield.operators.as_of import as_of_join
from downfield.operators.careers import careers
from downfield.operators.feature_table import (
    build_labelled_careers,
    add_history_features,
)
from downfield.operators.form import exponentially_smoothed_points
from downfield.operators.ranking import compute_average_ranks, top_k
from downfield.operators.sequences import NoSplitPointError, sequences
from downfield.runtime.sizing import MIN_SLICE_ROWS_SETTING
from tests.support.compare import values

GAME_SCHEMA = "stat_id long, player_id string, season int, week int, ppr_points double"

skewed_games_strategy = st.lists(
    st.tuples(
        st.sampled_from(["HOT"] * 6 + ["A", None]),
        st.sampled_from([2020] * 5 + [2021] + [2022] * 5 + [2023]),
        st.integers(1, 3),
        st.none() | st.integers(0, 30).map(float) | st.integers(31, 60).map(float),
    ),
    min_size=80,
    max_size=200,
)


def collect_features(games_df, min_games: int) -> dict[int, tuple]:
    """Return the label, previous score and five-game mean by stat_id, asserting unique IDs."""
    result = add_history_features(build_labelled_careers(games_df, min_games))
    rows = result.select(
        "stat_id", LABEL, "ppr_points_prev_week", "ppr_points_rolling_5"
    ).collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row[1:] for row in rows}


def reference_features(games: list[tuple], min_games: int) -> dict[int, tuple]:
    """Compute the expected output of `collect_features` in plain Python."""
    features = {}
    for player in {game[1] for game in games}:
        career = sorted(
            (g for g in games if g[1] == player), key=lambda g: (g[2], g[3], g[0])
        )
        pairs = zip(career, career[1:], strict=False)
        labelled = [
            (game, next_game[4])
            for game, next_game in pairs
            if next_game[4] is not None
        ]
        if min_games:
            seasons = [game[2] for game, _ in labelled]
            labelled = [
                row
                for row in labelled
                if player and seasons.count(row[0][2]) >= min_games
            ]
        for index, (game, label) in enumerate(labelled):
            recent = [prior_game[4] for prior_game, _ in labelled[:index]][-5:]
            non_null = [points for points in recent if points is not None]
            mean = sum(non_null) / len(non_null) if non_null else None
            features[game[0]] = (label, recent[-1] if recent else None, mean)
    return features


@pytest.mark.usefixtures("as_on_a_cluster")
@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(games=skewed_games_strategy, min_games=st.sampled_from([0, 2, 4, 9]))
def test_sliced_career_features_match_reference(table, games, min_games):
    rows = [(stat_id, *game) for stat_id, game in enumerate(games)]

    assert collect_features(table(GAME_SCHEMA, *rows), min_games) == reference_features(
        rows, min_games
    )


@pytest.mark.parametrize("hot_player", ["HOT", None])
def test_single_week_hot_key_is_split_into_small_window_partitions(
    spark, configure, hot_player
):
    configure(MIN_SLICE_ROWS_SETTING, 1_000)
    row_id = col("id")
    games_df = spark.range(90_000).select(
        xxhash64(row_id).alias("stat_id"),
        when(row_id % 3 == 0, hot_player)
        .otherwise(F.hex(row_id % 999))
        .alias("player_id"),
        lit(2024).alias("season"),
        lit(1).alias("week"),
        (row_id % 7 + 0.5).alias("ppr_points"),
    )

    labelled = build_labelled_careers(games_df)

    sizes_df = labelled.with_columns({"size": count("*").over(labelled.group())}).rows()
    max_size, row_count = sizes_df.agg(F.max("size"), count("*")).first()
    assert max_size < 6_000
    assert row_count == 90_000 - games_df.select("player_id").distinct().count()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_history_features_span_long_runs_of_null_scores(table):
    scores = [float(game) if game % 500 < 30 else None for game in range(1_200)]
    games = [
        (game, "HOT", 2024, game // 100, points) for game, points in enumerate(scores)
    ]
    games_df = table(GAME_SCHEMA, *games)
    with pytest.raises(NoSplitPointError):
        careers(games_df, reach=5, counting=col("ppr_points").isNotNull())

    assert collect_features(games_df, min_games=4) == reference_features(
        games, min_games=4
    )


def test_split_points_from_multiple_ranges_preserve_lag_and_lead(
    spark, configure, monkeypatch
):
    monkeypatch.setattr("downfield.operators.sequences._CUTS_PER_RANGE", 4)
    configure(MIN_SLICE_ROWS_SETTING, 1_000)
    df = spark.range(90_000).withColumn("key", lit("HOT"))

    sliced = sequences(df, ["key"], ["id"], reach=5)

    window = sliced.window()
    span = lead("id", 5).over(window) - lag("id", 5).over(window)
    result = sliced.with_columns(
        {"span": span, "size": count("*").over(sliced.group())}
    )
    aggregates = count("*"), count_if(col("span") == 10), F.max("size")
    row_count, correct_span_count, max_size = result.rows().agg(*aggregates).first()
    assert (row_count, correct_span_count) == (90_000, 90_000 - 10)
    assert max_size < 8_000


def test_short_sequences_are_not_sliced(spark, configure):
    configure(MIN_SLICE_ROWS_SETTING, 1_000)
    df = spark.range(90_000).withColumn("key", col("id") % 900)

    assert not sequences(df, ["key"], ["id"], reach=5).is_sliced


@pytest.mark.usefixtures("as_on_a_cluster")
def test_running_aggregates_carry_across_slices(table):
    rows = [
        (key, i // 40, i, (i * 7) % 11 or None)
        for key in ("A", None)
        for i in range(100)
    ]
    sliced = sequences(
        table("key string, part int, at int, amount int", *rows),
        ["key"],
        ["part", "at"],
        reach=2,
    )

    result = (
        sliced.with_earlier_sums({"total": col("amount")})
        .with_earlier_sums({"part_total": col("amount")}, "part")
        .with_earlier_maxima({"previous": col("at")})
        .rows()
        .collect()
    )

    assert sliced.is_sliced
    assert len(result) == len(rows)
    for row in result:
        preceding = rows[: row.at]
        assert row.total == sum(amount or 0 for *_, amount in preceding)
        assert row.part_total == sum(
            amount or 0 for *_, amount in preceding[40 * row.part :]
        )
        assert row.previous == (row.at - 1 if row.at else None)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_exponential_smoothing_matches_recurrence_on_long_sequence(table):
    scores = [
        None if game % 9 == 0 else float(game * game % 31) for game in range(4_000)
    ]
    games_df = table(
        GAME_SCHEMA,
        *[(game, "A", 2024, 1, points) for game, points in enumerate(scores)],
    )
    level, expected = None, []
    for points in scores:
        expected.append(level)
        if points is not None:
            level = points if level is None else 0.02 * points + 0.98 * level

    smoothed = exponentially_smoothed_points(
        sequences(games_df, ["player_id"], ["stat_id"]), [3, 99]
    )

    assert values(smoothed, "points_smooth_99", "stat_id") == pytest.approx(
        expected, abs=1e-10
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_as_of_join_matches_latest_event_strictly_before_row(table):
    def make_timestamp(micros):
        return datetime(2024, 9, 1, tzinfo=timezone.utc) + timedelta(
            microseconds=micros
        )

    rows = [(row_id, "A", make_timestamp(row_id)) for row_id in range(1, 7)]
    rows += [(7, "A", None), (8, None, make_timestamp(9))]
    events = [
        (1, "A", make_timestamp(2)),
        (3, "A", make_timestamp(4)),
        (2, "A", make_timestamp(4)),
        (8, "A", None),
        (9, None, make_timestamp(0)),
    ]

    result = as_of_join(
        table("row long, key string, time timestamp", *rows),
        table("event long, key string, filed timestamp", *events, *events),
        ["key"],
        row_time="time",
        row_id="row",
        event_time="filed",
        event_id="event",
    )

    assert values(result, "event", "row") == [None, None, 1, 1, 3, 3, None, None]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_tied_values_share_their_average_rank(table):
    df = table(
        "week int, points double",
        *[(1, points) for points in (5.0, 0.1, 5.0, 7.0, 5.0)],
    )

    assert values(
        compute_average_ranks(df, ["week"], "points", "rank"), "rank", "points"
    ) == [1, 3, 5]


def test_top_k_breaks_ties_by_ascending_key(table):
    df = table(
        "name string, score double", ("c", 2.0), ("d", None), ("b", 2.0), ("a", 1.0)
    )

    assert top_k(df, "score", 2, "name").collect() == [(1, "b", 2.0), (2, "c", 2.0)]
    assert top_k(df, "score", 9, "name").count() == 3
