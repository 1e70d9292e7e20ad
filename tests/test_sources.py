import csv
import math
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from downfield.plans import scans
from downfield.runtime import files, workspace
from downfield.sources.csv_files import write_csv
from downfield.sources.snapshots import get_or_create_snapshot, get_snapshot_name
from downfield.sources.tables import Sources
from tests.support.compare import assert_same_rows, values
from tests.support.league import EDGE_CASE_NAMES, write_source_file

CHARACTERS = st.sampled_from(',"\\\r\n\t\0 #a\ufeff') | st.characters(codec="utf-8")


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


def test_snapshot_name_includes_sorted_seasons():
    assert get_snapshot_name("stats", [2023, 2021]) == "stats_2021-2023"
    assert get_snapshot_name("players") == "players"


def test_complete_snapshot_is_reused_without_reading_source(spark, table, tmp_path):
    created_df = get_or_create_snapshot(
        spark, str(tmp_path), lambda: table("a long", (1,), (2,))
    )
    reused_df = get_or_create_snapshot(
        spark, str(tmp_path), lambda: pytest.fail("The source was read")
    )

    assert values(created_df, "a", "a") == values(reused_df, "a", "a") == [1, 2]


def test_rerun_rewrites_only_incomplete_snapshots(spark, league_dir, tmp_path):
    expected = scans.snapshot_sources(
        spark, league_dir, snapshot_dir=str(tmp_path)
    ).toArrow()
    mtimes_before = get_file_mtimes(tmp_path)
    (tmp_path / "schedules_2025" / "_SUCCESS").unlink()

    assert_same_rows(
        scans.snapshot_sources(spark, league_dir, snapshot_dir=str(tmp_path)), expected
    )

    rewritten = get_file_mtimes(tmp_path).items() - mtimes_before.items()
    assert {file.parent.name for file, _ in rewritten} == {"schedules_2025"}


def test_later_runs_reuse_default_snapshot_dir(spark, tmp_path):
    write_source_file(tmp_path, "injuries", [{"report_id": 1, "season": 2021}])
    scans.scan_injuries(spark, str(tmp_path))
    write_source_file(tmp_path, "injuries", [{"report_id": 2, "season": 2021}], "later")

    snapshot_df = scans.scan_injuries(spark, f"{tmp_path}/", seasons=[2021, 2023])

    assert values(snapshot_df, "report_id") == [1]


def test_missing_opportunity_table_is_empty_and_not_snapshotted(spark, tmp_path):
    sources = Sources(spark, str(tmp_path), str(tmp_path / "snapshots"))
    assert sources.opportunity([2024]).count() == 0

    write_source_file(tmp_path, "ff_opportunity", [{"opp_id": 1, "season": 2024}])

    assert sources.opportunity([2024]).count() == 1


def test_empty_directory_is_treated_as_missing_table(spark, tmp_path):
    (tmp_path / "schedules.parquet").mkdir()

    assert Sources(spark, str(tmp_path)).if_available("schedules") is None


def test_disabled_table_is_not_read_from_snapshot(spark, league_dir, tmp_path):
    sources = Sources(spark, league_dir, str(tmp_path))
    assert sources.if_available("players") is not None

    assert sources.without("players").if_available("players") is None


def test_corrupt_optional_table_raises(spark, tmp_path):
    # Arbitrary bytes that are not valid Parquet.
    (tmp_path / "schedules.parquet").write_text("damaged beyond repair")

    with pytest.raises(Py4JJavaError):
        Sources(spark, str(tmp_path)).if_available("schedules")


def test_csv_export_round_trips_edge_case_values(table, tmp_path):
    numbers = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2, 5e-324]
    timestamp = datetime(2024, 9, 1, 1, 2, 3, 456_789, tzinfo=timezone.utc)
    df = table(
        "name string, number double, moment timestamp",
        *[
            (name, number, timestamp)
            for name in [None, *EDGE_CASE_NAMES]
            for number in numbers
        ],
    )

    assert_same_rows(write_csv(df, str(tmp_path)), df, tolerance=0)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.none() | st.text(CHARACTERS), min_size=50))
def test_csv_export_round_trips_arbitrary_text(table, tmp_path, texts):
    df = table(
        "id int, a string, b string", *[(i, text, text) for i, text in enumerate(texts)]
    )

    assert_same_rows(write_csv(df, str(tmp_path)), df)


def test_ordered_csv_export_is_readable_by_standard_parser(table, tmp_path):
    df = table("id int, name string", *reversed(list(enumerate(EDGE_CASE_NAMES))))

    write_csv(df, str(tmp_path), order_by=["id"])

    names = []
    for part in sorted(tmp_path.glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            names += [row["name"] for row in csv.DictReader(csv_file)]
    assert names == EDGE_CASE_NAMES


def test_csv_export_refuses_to_overwrite_unrelated_files(table, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")

    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(table("a int"), str(tmp_path))


def test_materialize_writes_to_shared_dir(spark, table):
    materialized_df = workspace.materialize(table("a int", (1,)))

    assert all(
        workspace.get_shared_dir(spark) in file for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = workspace.IterationCheckpointer()
    first_df = checkpointer.materialize(spark.range(1))
    first_files = first_df.inputFiles()

    second_df = checkpointer.materialize(first_df.selectExpr("id + 1 AS id"))

    assert values(second_df, "id") == [1]
    assert first_files and not any(files.exists(spark, file) for file in first_files)


def test_csv_export_splits_large_partition_into_bounded_part_files(spark, tmp_path):
    exported_df = write_csv(spark.range(450_000, numPartitions=1), str(tmp_path))

    parts = [part.read_text().split() for part in sorted(tmp_path.glob("*.csv"))]
    assert [len(lines) - 1 for lines in parts] == [200_000, 200_000, 50_000]
    assert [int(line) for lines in parts for line in lines[1:]] == list(range(450_000))
    assert exported_df.count() == 450_000


@pytest.mark.parametrize("count", [30, 1_005])
def test_part_file_names_preserve_row_order_within_partition(
    spark, configure, tmp_path, count
):
    configure("spark.sql.files.maxRecordsPerFile", 1)
    configure("spark.sql.shuffle.partitions", 1)

    write_csv(
        spark.range(count).selectExpr("-id AS id"), str(tmp_path), order_by=["id"]
    )

    parts = [part.read_text().split()[1:] for part in sorted(tmp_path.glob("*.csv"))]
    assert len(parts) > 1
    assert [int(line) for lines in parts for line in lines] == list(range(1 - count, 1))
