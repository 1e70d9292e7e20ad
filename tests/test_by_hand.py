"""Test jobs on a few synthetic games against hand-computed expected values."""

import math
from datetime import datetime, timezone

import numpy as np
import pytest

from downfield.catalog import JOBS
from downfield.columns import POINTS
from downfield.models.ridge import Ridge
from downfield.models.scaling import Scaler
from downfield.models.store import save_model
from tests.support.league import write_source_file


def at(month: int, day: int, hour: int = 17) -> datetime:
    return datetime(2022, month, day, hour, tzinfo=timezone.utc)


def make_stat_line(
    stat_id, season, week, targets, receptions, yards, opponent="Y", **overrides
) -> dict:
    return {
        "stat_id": stat_id,
        "player_id": "A",
        "position": "WR",
        "season": season,
        "week": week,
        "game_id": f"week {week}",
        "team": "X",
        "opponent_team": opponent,
        "targets": targets,
        "receptions": receptions,
        "receiving_yards": yards,
        "receiving_tds": 0,
        "receiving_air_yards": 0,
        "target_share": targets / 20,
        "air_yards_share": 0.0,
        "wopr": 0.0,
        "published_at": at(1, 1),
    } | overrides


def make_schedule_row(
    schedule_id, week, kickoff, home_team, roof, wind, spread, total
) -> dict:
    keys = {
        "schedule_id": schedule_id,
        "game_id": f"week {week}",
        "season": 2022,
        "week": week,
    }
    venue = {
        "kickoff_at": kickoff,
        "home_team": home_team,
        "roof": roof,
        "temp": 70,
        "wind": wind,
    }
    return keys | venue | {"spread_line": spread, "total_line": total}


def estimate(opp_id: int, week: int, points: float) -> dict:
    other_metrics = [
        "expected_receptions",
        "expected_yards",
        "expected_tds",
        "rush_fantasy_points_exp",
    ]
    other_metrics += ["fantasy_points_exp", "max_air_yards", "opportunity_share"]
    keys = {"opp_id": opp_id, "player_id": "A", "season": 2022, "week": week}
    return keys | dict.fromkeys(other_metrics, 1) | {"rec_fantasy_points_exp": points}


def make_correction(
    correction_id: int, corrected_line: dict, published_at: datetime, is_void=False
) -> dict:
    return corrected_line | {
        "correction_id": correction_id,
        "is_void": is_void,
        "published_at": published_at,
    }


# Receiver A scores 1 point in 2021, and 2, 4, 6, 12 and 8 in 2022. Stat ids 2-5 are training rows.
STAT_LINES = [
    make_stat_line(1, 2021, 17, 1, 1, 0),
    make_stat_line(2, 2022, 1, 2, 1, 10),
    make_stat_line(3, 2022, 2, 4, 2, 20, "Z"),
    make_stat_line(4, 2022, 4, 6, 3, 30, published_at=at(10, 9)),
    make_stat_line(5, 2022, 5, 4, 4, 80, "Z"),
    make_stat_line(6, 2022, 6, 4, 5, 30),
    make_stat_line(
        7, 2022, 1, 10, 0, 0, player_id="B", position="RB", carries=8, receiving_tds=1
    ),
    make_stat_line(8, 2022, 1, 0, 0, 0, player_id="C", punt_return_yards=9),
    make_stat_line(9, 2022, 6, 10, 0, 0, player_id="D", position="TE"),
]


@pytest.fixture(scope="module")
def job(spark, tmp_path_factory):
    """Return a function that runs a job on `STAT_LINES` and returns its sorted rows."""
    data_dir = tmp_path_factory.mktemp("by_hand")
    schedules = [
        make_schedule_row(1, 1, at(9, 11), "X", "dome", None, 0.0, 40.0),
        make_schedule_row(2, 2, at(9, 19, hour=0), "Z", "outdoors", 20, -3.0, 44.0),
        make_schedule_row(3, 4, at(10, 2), "X", "Retractable DOME", None, 2.0, 50.0),
        make_schedule_row(4, 5, at(10, 9), "Z", "closed", 5, 1.0, 41.0),
        make_schedule_row(5, 2, at(9, 25), "X", "dome", 0, 9.0, 99.0),
    ]
    estimates = [estimate(week, week, 5.0) for week in (1, 2, 4, 5)]
    corrections = [
        make_correction(1, STAT_LINES[2] | {"receiving_yards": 50}, at(10, 2)),
        make_correction(2, STAT_LINES[6], at(12, 1), is_void=True),
        make_correction(3, STAT_LINES[8] | {"stat_id": 10}, at(12, 1)),
        make_correction(4, STAT_LINES[3], at(12, 1)),
    ]
    write_source_file(data_dir, "player_stats", STAT_LINES)
    write_source_file(data_dir, "schedules", schedules)
    write_source_file(
        data_dir,
        "ff_opportunity",
        [*estimates, estimate(6, 6, math.nan), estimate(7, 1, 3.0)],
    )
    write_source_file(data_dir, "stat_corrections", corrections)
    return lambda name: sorted(JOBS[name](spark, str(data_dir)).collect())


@pytest.fixture(scope="module")
def model_job(spark, tmp_path_factory):
    """Return a function that runs a job on one player's complete career.

    The saved model predicts that the next game's points equal the current game's.
    """
    data_dir = tmp_path_factory.mktemp("one_career")
    points_by_season = {2021: [0, 2, 6], 2022: [8], 2023: [*range(1, 13), 20]}
    games = [
        make_stat_line(
            100 * season + week,
            season,
            week,
            1,
            receptions,
            0,
            team="X" if week < 12 else "W",
        )
        for season in points_by_season
        for week, receptions in enumerate(points_by_season[season], 1)
    ]
    write_source_file(data_dir, "player_stats", games)
    write_source_file(
        data_dir,
        "schedules",
        [make_schedule_row(n, n, None, "X", "dome", 0, 0.0, 40.0) for n in range(14)],
    )
    identity_model = Ridge(
        Scaler((POINTS,), np.zeros(1), np.ones(1)), np.ones(1), 0.0, 1.0, 2
    )
    save_model(spark, identity_model, f"{data_dir}/model")

    def run_job(name: str):
        job_kwargs = (
            {} if name == "feature_drift" else {"model_path": f"{data_dir}/model"}
        )
        return sorted(JOBS[name](spark, str(data_dir), **job_kwargs).collect())

    return run_job


def assert_rows(rows, expected: list[tuple], skipping: int = 0) -> None:
    assert [tuple(row)[skipping:] for row in rows] == [
        pytest.approx(row) for row in expected
    ]


def test_volatility_uses_earlier_training_rows_only(job):
    expected = [
        (None, None, None, 0, None, None),
        (2, 2, None, 1, 2, None),
        (2, 4, 2**0.5, 2, 3, 2**0.5),
        (2, 6, 2, 3, 4, 2),
    ]

    assert_rows(job("player_volatility"), expected, skipping=4)


def test_usage_trends_count_games_not_weeks_and_exclude_current_game(job):
    expected = [(None, None, None), (None, None, 2), (2, 0.1, 3), (2, 0.1, 4)]

    assert_rows(job("usage_trends"), expected, skipping=4)


def test_team_offense_aggregates_all_positions_across_seasons(job):
    expected = [
        ("X", 1, 1, 0, 0, 1),
        ("X", 2, 13 / 2, 5, 1 / 2, 13 / 21),
        ("X", 3, 17 / 3, 10, 1 / 3, 17 / 25),
        ("X", 4, 23 / 4, 15, 1 / 4, 23 / 31),
    ]

    assert_rows(job("team_offense_context"), expected, skipping=4)


def test_opponent_defense_excludes_predicted_game(job):
    expected = [
        ("Z", 0, None, None),
        ("Y", 2, 1.5, 5),
        ("Z", 1, 4, 20),
        ("Y", 3, 3, 40 / 3),
    ]

    assert_rows(job("opponent_defense_context"), expected, skipping=4)


def test_upcoming_game_uses_first_schedule_row(job):
    expected = [
        (2022, 2, "week 2", 0, 0, -3, 44, 8),
        (2022, 4, "week 4", 1, 1, 2, 50, 13),
        (2022, 5, "week 5", 0, 0, 1, 41, 7),
        (2022, 6, "week 6", None, 0, None, None, None),
    ]

    assert_rows(job("upcoming_game_context"), expected, skipping=4)


def test_point_in_time_form_uses_only_data_published_strictly_before_kickoff(job):
    before_correction = (3, 3, 4, 7 / 3, 7 / 3)
    without_late_line = (3, 3, 7, 10 / 3, 7 / 3)
    no_kickoff = (0, None, None, None, None)
    expected = [(2, 2, 2, 1.5, 1.5), before_correction, without_late_line, no_kickoff]

    assert_rows(job("point_in_time_form"), expected, skipping=5)


def test_tied_players_get_same_depth_rank_and_shares_sum_to_one(job):
    rows = job("target_competition")

    expected = [
        ("A", 20, 0.5, 1, 0.375),
        ("B", 10, 0.25, 2, 0.375),
        ("D", 10, 0.25, 2, 0.375),
    ]
    assert_rows(rows, [("A", 1, 1, 1, 1), *expected], skipping=2)
    assert sum(row.season_share for row in rows if row.season == 2022) == 1


def test_points_over_expected_uses_latest_finite_estimate(job):
    assert_rows(job("points_over_expected"), [("A", 2022, 4, 24, 18, 1.5)])


def test_situational_splits_have_consistent_subtotals(job):
    splits = {row[:3]: row[3:] for row in job("situational_splits")}

    assert splits["home", "dome", "unknown"] == pytest.approx(
        (3, 8 / 3, (28 / 3) ** 0.5)
    )
    assert splits["away", "all", "all"] == pytest.approx((2, 8, 32**0.5))
    assert splits["away", "other", "windy"] == (1, 4, None)
    assert splits["all", "all", "all"][:2] == pytest.approx((7, 33 / 7))
    assert sum(games for games, *_ in splits.values()) == 7 * 2**3


def test_label_gap_audit_groups_by_split_and_gap_type(job):
    expected = [
        ("train", "validation", "next_season", 1, 2),
        ("validation", "validation", "later_week", 1, 6),
        ("validation", "validation", "next_week", 3, 8),
    ]

    assert_rows(job("label_gap_audit"), expected)


def test_wind_is_only_missing_feature_for_dome_games(job):
    counts = {row[:2]: row[2:] for row in job("feature_missingness")}

    assert len(counts) == 2 * 39
    # Week 1 has two estimates, so the join produces two rows for that game.
    assert counts[2022, "wind"] == (5, 3, 3) and counts[2022, "temp"] == (5, 0, 0)
    assert counts[2021, "wind"] == (1, 1, 0) and counts[2021, POINTS] == (1, 0, 0)
    assert all(
        sole_missing <= missing <= total
        for total, missing, sole_missing in counts.values()
    )


def test_dataset_counts_never_increase_between_stages(job):
    counts = {row[:2]: row[2:] for row in job("dataset_shape")}

    stages = ["raw", "position", "active", "labelled", "min_games"]
    assert [counts[stage, 2021] for stage in stages] == [(1, 1)] * 4 + [(0, 0)]
    assert [counts[stage, 2022] for stage in stages] == [
        (8, 4),
        (6, 2),
        (5, 1),
        (4, 1),
        (4, 1),
    ]


def test_snapshot_drift_ignores_no_op_corrections(job):
    expected = [
        (3, "changed", "receiving_yards", 4, 7),
        (7, "removed", None, 6, None),
        (10, "added", None, None, 0),
    ]

    assert_rows(job("snapshot_drift"), expected)


def test_only_fresh_snapshots_include_corrections(job):
    expected = [
        ("again", 2022, 4, 1, 30),
        ("first", 2022, 4, 1, 30),
        ("fresh", 2022, 4, 1, 33),
    ]

    assert_rows(job("rebuild_from_snapshot"), expected)


def test_feature_drift_is_scaled_by_training_stddev(model_job):
    rows = model_job("feature_drift")

    expected = [(2, 0, 1), (1, 2, 0), (12, 1.25, (143 / 12) ** 0.5 / 2)]
    assert_rows([row for row in rows if row.feature == POINTS], expected, skipping=2)
    assert all(row.mean_shift == pytest.approx(0) for row in rows if row.season == 2021)


def test_calibration_splits_twelve_rows_into_near_equal_deciles(model_job):
    deciles = [row for row in model_job("ridge_calibration") if row.split == "test"]

    assert [row.row_count for row in deciles] == [2, 1, 1, 1, 1, 2, 1, 1, 1, 1]
    assert [row.mean_prediction for row in deciles] == [
        1.5,
        3,
        4,
        5,
        6,
        7.5,
        9,
        10,
        11,
        12,
    ]
    assert [row.mean_actual for row in deciles] == [
        2.5,
        4,
        5,
        6,
        7,
        8.5,
        10,
        11,
        12,
        20,
    ]


def test_error_by_segment_covers_all_rows_in_each_dimension(model_job):
    errors = {row[:2]: row[2:] for row in model_job("error_by_segment")}

    assert errors["team", "X"] == (11, -1, 1, 1)
    assert errors["team", "W"] == errors["week", "12"] == (1, -8, 8, 8)
    assert errors["all", "all"] == errors["player", "A"] == (12, -19 / 12, 19 / 12, 2.5)
    assert sum(count for count, *_ in errors.values()) == 4 * 12
