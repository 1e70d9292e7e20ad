"""End-to-end tests of the feature pipeline against hand-computed expected values."""

import logging
from dataclasses import replace

import pytest

from downfield.columns import LABEL, MOMENTUM, MissingColumnError
from downfield.operators.feature_table import CONTEXT_FEATURES
from downfield.plans import datasets, steps
from downfield.plans.datasets import training_dataset
from downfield.plans.recipes import StudyConfig
from downfield.sources.csv_files import read_csv
from downfield.sources.tables import MissingTableError
from tests.support.compare import assert_same_rows, run_sql_definition, values
from tests.support.league import write_source_file

STAT_LINE_SCHEMA = """
    player_id string, season int, week int, position string,
    rec long, rec_yds long, rec_td long, targets long
"""


@pytest.fixture
def landed(table, tmp_path):
    """Return a function that writes stat lines and returns the data directory.

    The table has a minimal schema without row ids, and no other source tables are written.
    """

    def write_stat_lines(*lines, without=(), name="player_stats"):
        table(STAT_LINE_SCHEMA, *lines).drop(*without).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
        return str(tmp_path)

    return write_stat_lines


def make_lines_with_points(*seasons: tuple[int, list]) -> list[tuple]:
    """Build one receiver's stat lines from (season, weekly points) pairs."""
    return [
        ("A", season, week, "WR", points, 0, 0, 1)
        for season, scores in seasons
        for week, points in enumerate(scores, start=1)
    ]


def test_minimal_schema_builds_features_from_available_columns(spark, landed, tmp_path):
    data_dir = landed(
        *[
            ("A", 2024, n, "WR", 4 + n, 40 + 10 * n, 1 - n % 2, 6 + n)
            for n in range(1, 6)
        ],
        ("B", 2024, 1, "WR", 3, 30, 0, 5),
        ("B", 2024, 2, "WR", 4, 40, 0, 6),
    )
    export_path = str(tmp_path / "new" / "folder")

    result = training_dataset(
        spark, data_dir, with_opportunity=True, output_path=export_path
    )

    expected = {
        "player_id": ["A"] * 4,
        "season": [2024] * 4,
        "week": [1, 2, 3, 4],
        "ppr_points": [10, 18, 14, 22],
        "ppr_points_prev_week": [None, 10, 18, 14],
        MOMENTUM: [None, 0, 4, 0],
        "rec_prev_week": [None, 5, 6, 7],
        "targets_prev_week": [None, 7, 8, 9],
        "rec_yds_prev_week": [None, 50, 60, 70],
        "rec_td_prev_week": [None, 0, 1, 0],
        "ppr_points_rolling_3": [None, 10, 14, 14],
        "ppr_points_rolling_5": [None, 10, 14, 14],
        "rec_yds_rolling_3": [None, 50, 55, 60],
        "rec_yds_rolling_5": [None, 50, 55, 60],
        "targets_rolling_3": [None, 7, 7.5, 8],
        "targets_rolling_5": [None, 7, 7.5, 8],
        LABEL: [18, 14, 22, 18],
    }
    assert result.columns == list(expected)
    assert result.orderBy("week").toArrow().to_pydict() == expected
    assert_same_rows(read_csv(spark, export_path, result.schema), result)


def test_min_games_counts_only_labelled_games(spark, landed):
    data_dir = landed(*make_lines_with_points((2024, [1, 2, 3, 4])))

    assert training_dataset(spark, data_dir, min_games=4).count() == 0
    assert training_dataset(spark, data_dir, min_games=3).count() == 3


def test_season_below_min_games_contributes_to_labels_but_not_lags(spark, landed):
    data_dir = landed(
        *make_lines_with_points((2022, [1, 2]), (2023, [3]), (2024, [4, 5, 6]))
    )

    result = training_dataset(spark, data_dir, min_games=2)

    assert values(result, LABEL, "ppr_points") == [2, 3, 5, 6]
    assert values(result, "ppr_points_prev_week", "ppr_points") == [None, 1, 2, 4]


def test_game_before_null_score_is_dropped(spark, landed):
    data_dir = landed(*make_lines_with_points((2024, [10, 20, None, 40, 50])))

    result = training_dataset(spark, data_dir, min_games=None)

    assert values(result, "ppr_points", "week") == [10, None, 40]
    assert values(result, "ppr_points_prev_week", "week") == [None, 10, None]


def test_season_filter_is_applied_before_labels_and_lags(spark, landed):
    data_dir = landed(
        *make_lines_with_points(
            (2021, [1, 2]), (2022, [3]), (2023, [4, 5]), (2024, [6])
        )
    )

    result = training_dataset(spark, data_dir, seasons=[2023, 2021], min_games=0)

    assert values(result, LABEL, "ppr_points") == [2, 4, 5]


def test_builds_dataset_for_non_default_position(spark, league_dir):
    expected = run_sql_definition(league_dir, "position_training_datasets").to_pandas()

    result = training_dataset(spark, league_dir, position="TE")

    assert values(result, "stat_id", "stat_id") == sorted(
        expected.stat_id[expected.position == "TE"]
    )


@pytest.mark.parametrize(
    "absent", ["player_id", "season", "week", "rec", "rec_yds", "rec_td"]
)
@pytest.mark.parametrize("seasons", [None, [2024]])
def test_training_dataset_reports_missing_column(spark, landed, absent, seasons):
    with pytest.raises(MissingColumnError, match=absent):
        training_dataset(spark, landed(without=[absent]), seasons=seasons)


def test_study_config_rejects_overlapping_splits():
    with pytest.raises(ValueError, match="only one"):
        StudyConfig(validation_seasons=[2021, 2022])


def test_materialized_feature_table_is_reused_across_jobs(spark, league_dir, tmp_path):
    study = StudyConfig(features_dir=str(tmp_path / "features"))
    datasets.modelling_dataset(spark, league_dir, study=study)

    result = datasets.model_frame(spark, str(tmp_path / "no tables here"), study=study)

    assert_same_rows(result, run_sql_definition(league_dir, "model_frame"))
    other_study = replace(study, with_opportunity=False)
    assert (
        "opp_id"
        not in datasets.modelling_dataset(spark, league_dir, study=other_study).columns
    )


def test_missing_player_stats_table_raises(spark, tmp_path):
    with pytest.raises(MissingTableError, match="player_stats"):
        training_dataset(spark, str(tmp_path))


def test_empty_lookup_tables_add_no_columns(spark, tmp_path):
    for name in ("player_stats", "schedules", "ff_opportunity"):
        write_source_file(tmp_path, name, [])

    result = datasets.modelling_dataset(spark, str(tmp_path))

    assert result.count() == 0
    assert not {"opp_id", "expected_yards", *CONTEXT_FEATURES} & set(result.columns)
    assert "is_home" not in steps.join_schedule_context(spark, str(tmp_path)).columns


@pytest.mark.parametrize("absent", ["player_id", "season", "week"])
def test_opportunity_table_missing_join_key_adds_no_metrics(
    spark, table, landed, absent
):
    data_dir = landed(*make_lines_with_points((2024, [1, 2])))
    opportunity = table(
        "player_id string, season int, week int, expected int", ("A", 2024, 1, 5)
    )
    opportunity.drop(absent).write.parquet(f"{data_dir}/ff_opportunity.parquet")

    result = datasets.modelling_dataset(spark, data_dir)

    assert result.count() == 1
    assert "expected" not in result.columns


def test_archive_warns_and_skips_position_filter_without_position_data(spark, landed):
    data_dir = landed(
        *make_lines_with_points((2012, [1, 2, 3, 4, 5])),
        without=["position"],
        name="archive_stats",
    )

    with pytest.warns(UserWarning, match="position"):
        assert datasets.archive_training_dataset(spark, data_dir).count() == 4


def test_rerun_overwrites_interrupted_export(spark, league_dir, tmp_path, caplog):
    export_dirs = {
        "output_dir": str(tmp_path / "out"),
        "snapshot_dir": str(tmp_path / "snapshots"),
    }
    datasets.train_eval_export(spark, league_dir, **export_dirs)
    # Simulate a partial file left by an interrupted write.
    (tmp_path / "out" / "training" / "part-stopped.csv").write_text('stat_id\n"cut off')

    with caplog.at_level(logging.INFO, "downfield"):
        result = datasets.train_eval_export(spark, league_dir, **export_dirs)

    assert_same_rows(result, run_sql_definition(league_dir, "train_eval_export"))
    row_count = result.where("dataset = 'evaluation'").count()
    assert f"row_count={row_count}, column_count=41" in caplog.text
    assert "First rows of the training set" in caplog.text
    assert (tmp_path / "snapshots" / "schedules_2025").is_dir()
