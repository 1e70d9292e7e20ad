"""Test that reruns overwrite or resume from the previous output and never return stale rows."""

import os
import shutil
import subprocess
import sys
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

import downfield
from downfield.catalog import JOBS
from downfield.plans import datasets, maintenance, scans
from downfield.plans.recipes import ExportConfig, StudyConfig
from downfield.runtime.workspace import resolve_job_dir
from downfield.sources.keyed_table import KeyedTable
from downfield.streaming import monitors, players
from downfield.streaming.runner import StreamOptions
from tests.support.compare import assert_same_rows, run_sql_definition, values
from tests.support.league import (
    make_game,
    write_source_file,
    copy_initial_files,
    copy_remaining_files,
)


def get_input_dirs(df) -> set[Path]:
    return {Path(file.removeprefix("file:")).parent for file in df.inputFiles()}


def read_source_file(data_dir: Path, table_name: str, file_stem: str) -> list[dict]:
    return pq.read_table(
        data_dir / f"{table_name}.parquet" / f"{file_stem}.parquet"
    ).to_pylist()


@pytest.fixture
def rows_read(monkeypatch) -> list[int]:
    """Record the input row count of each streaming query when it is stopped."""
    counts, original_stop = [], StreamingQuery.stop

    def record_and_stop(query):
        counts.append(
            sum(progress["numInputRows"] for progress in query.recentProgress)
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_and_stop)
    return counts


@pytest.mark.parametrize("name", ["train_eval_export", "export_table"])
def test_rerun_with_defaults_reuses_output_dir(spark, league_dir, name):
    first_run_dirs = get_input_dirs(JOBS[name](spark, league_dir))

    rerun_result = JOBS[name](spark, f"{league_dir}/")

    assert get_input_dirs(rerun_result) == first_run_dirs
    assert_same_rows(rerun_result, run_sql_definition(league_dir, name))


def test_default_job_dir_depends_on_job_data_dir_and_config(spark):
    def resolve_dir(job="job", data_dir="/data", *configs) -> str:
        return resolve_job_dir(spark, job, data_dir, None, *configs)

    list_config, range_config = (
        StudyConfig(test_seasons=seasons)
        for seasons in ([2023, 2024], range(2023, 2025))
    )
    job_dirs = [
        resolve_dir(),
        resolve_dir("other"),
        resolve_dir("job", "/other"),
        resolve_dir("job", "/data", list_config),
    ]

    assert len({*job_dirs, resolve_dir("job", "/data", ExportConfig())}) == 5
    assert (
        resolve_dir("job", "/data", range_config)
        == resolve_dir("job", "/data", StudyConfig())
        == job_dirs[-1]
    )


def test_default_stream_resumes_unless_source_file_was_replaced(
    spark, tmp_path, rows_read
):
    def run_stream(**options) -> list:
        form = players.stream_player_form(
            spark, str(tmp_path), options=StreamOptions(**options)
        )
        return form.select("games", "last_points").collect()

    write_source_file(
        tmp_path, "player_stats", [make_game(1, 1, 1), make_game(2, 2, 2)]
    )
    assert run_stream() == run_stream() == [(2, 2)]
    write_source_file(tmp_path, "player_stats", [make_game(3, 3, 3)], "later")
    assert run_stream() == [(3, 3)]
    write_source_file(tmp_path, "player_stats", [make_game(3, 3, 9)], "later")
    assert run_stream() == run_stream(start_over=True) == [(3, 9)]

    assert rows_read == [2, 0, 1, 3, 3]


def test_stream_with_explicit_work_dir_warns_only_on_replaced_files(
    spark, tmp_path, caplog
):
    def run_and_check_warning() -> tuple[list, bool]:
        caplog.clear()
        options = StreamOptions(str(tmp_path / "work"))
        form = players.stream_player_form(spark, str(tmp_path), options=options)
        return values(form, "games"), "stale rows" in caplog.text

    write_source_file(tmp_path, "player_stats", [make_game(1, 1, 1)], "first")
    assert run_and_check_warning() == ([1], False)
    (tmp_path / "player_stats.parquet" / "first.parquet").unlink()
    write_source_file(tmp_path, "player_stats", [make_game(2, 2, 2)], "later")
    assert run_and_check_warning() == ([2], False)
    write_source_file(
        tmp_path, "player_stats", [make_game(2, 2, 9), make_game(3, 3, 3)], "later"
    )

    assert run_and_check_warning() == run_and_check_warning() == ([2], True)
    assert "later.parquet" in caplog.text


def test_default_stream_resets_when_lookup_table_changes(spark, tmp_path):
    schedule_row = {
        "schedule_id": 1,
        "game_id": "G",
        "season": 2024,
        "total_line": 40.0,
    }
    write_source_file(
        tmp_path, "player_stats", [make_game(1, 1, 1) | {"game_id": "G", "team": "X"}]
    )
    write_source_file(tmp_path, "schedules", [])
    assert values(monitors.stream_game_totals(spark, str(tmp_path)), "total_line") == [
        None
    ]

    write_source_file(tmp_path, "schedules", [schedule_row], "later")

    assert values(monitors.stream_game_totals(spark, str(tmp_path)), "total_line") == [
        40
    ]


def test_game_totals_use_no_state_store_and_prune_past_seasons(spark, tmp_path):
    work_dir = tmp_path / "work"

    def append_and_run(*records: tuple[int, str, int]):
        rows = [
            make_game(stat_id, 1, stat_id)
            | {"game_id": game_id, "team": "X", "season": season}
            for stat_id, game_id, season in records
        ]
        write_source_file(tmp_path, "player_stats", rows, f"from-{records[0][0]}")
        options = StreamOptions(str(work_dir))
        return monitors.stream_game_totals(spark, str(tmp_path), options=options)

    write_source_file(tmp_path, "schedules", [])
    append_and_run((1, "old", 2023), (2, "new", 2024))
    past_season_files = {
        file: file.read_bytes() for file in work_dir.glob("totals/*/*=2023/*.parquet")
    }
    for file in past_season_files:
        # Corrupt the file so the micro-batch fails if it reads this season's partition.
        file.write_bytes(b"not parquet")
    append_and_run((4, "new", 2024))
    for file, content in past_season_files.items():
        file.write_bytes(content)
    totals = append_and_run((8, "old", 2023), (16, "new", 2023))

    assert past_season_files and not list(work_dir.glob("checkpoints/*/state"))
    assert values(totals, "receptions", "game_id") == [2 + 4 + 16, 1 + 8]
    assert values(totals, "line_count", "game_id") == [3, 2]


@pytest.mark.parametrize(
    "name",
    ["stream_next_game_labels", "stream_opportunity_join", "stream_injury_status"],
)
def test_incremental_run_after_backfill_reads_new_rows_once_and_prunes_past_seasons(
    spark, tmp_path, monkeypatch, rows_read, name
):
    def write_weeks(file_stem: str, weeks: list[tuple[int, int]]) -> None:
        for table_name in ("player_stats", "ff_opportunity", "injuries"):
            rows = [
                make_game(row_id, week, 1)
                | {
                    "opp_id": row_id,
                    "report_id": row_id,
                    "gsis_id": "A",
                    "season": season,
                }
                for season, week in weeks
                for row_id in [100 * season + week]
            ]
            write_source_file(tmp_path, table_name, rows, file_stem)

    seasons_read = set()
    original_read = KeyedTable.read

    def spy_read(keyed_table, before=None, since=None):
        df = original_read(keyed_table, before, since)
        if spark.streams.active:
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "PartitionFilters: []" not in plan
            seasons_read.update(values(df, keyed_table.season_key))
        return df

    write_weeks(
        "backfill", [(season, week) for season in range(2020, 2025) for week in (1, 2)]
    )
    JOBS[name](spark, str(tmp_path))
    write_weeks("this-week", [(2024, 3)])
    monkeypatch.setattr(KeyedTable, "read", spy_read)

    JOBS[name](spark, str(tmp_path))

    assert seasons_read - {None} == {2024}
    assert rows_read == ([20, 2] if name == "stream_opportunity_join" else [10, 1])


@pytest.mark.parametrize(
    "name", ["merge_stat_corrections", "refresh_training_dataset", "append_new_season"]
)
def test_incremental_table_reflects_new_and_modified_source_files(
    spark, league_dir, tmp_path, name
):
    def assert_matches_full_recompute() -> None:
        assert_same_rows(
            JOBS[name](spark, str(data_dir)), run_sql_definition(str(data_dir), name)
        )

    data_dir = tmp_path / "data"
    copy_initial_files(league_dir, data_dir, ["player_stats"])
    corrections_subset = read_source_file(data_dir, "stat_corrections", "part-0")[:6]
    assert_matches_full_recompute()
    copy_remaining_files(league_dir, data_dir)
    write_source_file(
        data_dir,
        "player_stats",
        [make_game(-week, week, week) for week in range(1, 7)],
        "newcomer",
    )
    assert_matches_full_recompute()
    write_source_file(
        data_dir,
        "player_stats",
        read_source_file(data_dir, "player_stats", "part-1")[::2],
        "part-1",
    )
    write_source_file(data_dir, "stat_corrections", corrections_subset)
    assert_matches_full_recompute()


def test_refresh_handles_stat_line_reassigned_to_another_player_twice(spark, tmp_path):
    stat_lines = [
        make_game(10 * i + week, week, week) | {"player_id": player_id}
        for i, player_id in enumerate("ABC")
        for week in range(1, 8)
    ]
    write_source_file(tmp_path, "player_stats", stat_lines)
    write_source_file(
        tmp_path, "schedules", [{"schedule_id": 1, "game_id": "G", "season": 2024}]
    )

    for i, player_id in enumerate("BC"):
        correction = stat_lines[3] | {
            "player_id": player_id,
            "correction_id": i,
            "is_void": False,
        }
        write_source_file(tmp_path, "stat_corrections", [correction], f"part-{i}")

        result = maintenance.refresh_training_dataset(spark, str(tmp_path))

        assert_same_rows(
            result, run_sql_definition(str(tmp_path), "refresh_training_dataset")
        )


def test_snapshot_drift_includes_changes_without_correction_records(spark, tmp_path):
    snapshot_dir = str(tmp_path / "snapshots")
    write_source_file(tmp_path, "stat_corrections", [])
    write_source_file(
        tmp_path,
        "player_stats",
        [make_game(1, 1, 1), make_game(2, 2, 2), make_game(3, 3, 3)],
    )
    scans.snapshot_table(spark, str(tmp_path), snapshot_dir=snapshot_dir)
    write_source_file(
        tmp_path,
        "player_stats",
        [make_game(1, 1, 1), make_game(2, 2, 5), make_game(4, 4, 4)],
    )

    drift = maintenance.snapshot_drift(spark, str(tmp_path), snapshot_dir=snapshot_dir)

    assert sorted(drift.collect()) == [
        (2, "changed", "receptions", 2, 5),
        (3, "removed", None, 3, None),
        (4, "added", None, None, 4),
    ]


def test_ordered_export_writes_sorted_part_files_and_removes_stale_ones(
    spark, league_dir, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    expected = run_sql_definition(league_dir, "ordered_csv_export").sort_by(
        "record_number"
    )

    for num_partitions in (8, 3):
        configure("spark.sql.shuffle.partitions", num_partitions)
        result = datasets.ordered_csv_export(
            spark, league_dir, output_path=str(tmp_path)
        )

        part_pdfs = [
            pd.read_csv(part_file) for part_file in sorted(tmp_path.glob("*.csv"))
        ]
        assert len(part_pdfs) == num_partitions
        assert pd.concat(part_pdfs).stat_id.tolist() == expected["stat_id"].to_pylist()
        assert_same_rows(result, expected)


SCAN_AND_SCORE_SCRIPT = """
import logging, sys
from downfield.catalog import JOBS
from downfield.models.network_training import Training
from downfield.runtime.session import get_session

logging.basicConfig(stream=sys.stdout, level=logging.INFO)
JOBS["scan_injuries"](get_session(), ".").where("report_id = -1").select("note").show()
JOBS["stored_network_scores"](get_session(), ".", training=Training(max_epochs=1))
"""


def test_second_process_reuses_snapshot_and_model_without_shared_dir(
    league_dir, tmp_path
):
    def run_script(note: str) -> str:
        write_source_file(
            tmp_path, "injuries", [{"report_id": -1, "season": 2021, "note": note}]
        )
        submit_args = "--master local[2] --conf spark.sql.shuffle.partitions=2"
        env_overrides = {
            "PYTHONPATH": str(Path(downfield.__file__).parents[1]),
            "PYSPARK_SUBMIT_ARGS": f"{submit_args} --conf spark.ui.enabled=false pyspark-shell",
        }
        command = [sys.executable, "-c", SCAN_AND_SCORE_SCRIPT]
        return subprocess.check_output(
            command, cwd=tmp_path, env=os.environ | env_overrides, text=True
        )

    copy_remaining_files(league_dir, tmp_path)

    first_output = run_script("as first pulled")
    second_output = run_script("as pulled later")

    assert "as first pulled" in first_output and "as first pulled" in second_output
    assert (
        "Trained the network" in first_output
        and "Trained the network" not in second_output
    )
