import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from downfield.sources.keyed_table import KeyedTable

SCHEMA = "id int, name string"


@pytest.fixture
def stored(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["id"], compact_after=3
    )


def collect_as_dict(df) -> dict:
    rows = df.collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


@pytest.mark.parametrize(
    ("initial_rows", "compacted_as"), [(0, "full"), (50_000, "merged")]
)
def test_upserts_and_deletes_match_dict_semantics_across_compactions(
    table, stored, tmp_path, initial_rows, compacted_as
):
    rng = random.Random(0)
    expected = {key: hex(key) for key in range(initial_rows)}
    assert collect_as_dict(stored.read()) == {}
    stored.upsert(table(SCHEMA, *expected.items()))
    for step in range(6):
        *upserted_keys, deleted_key = rng.sample([None, 1, 2, 3, 4, 5], 3)
        changes = {key: f"step {step}" for key in upserted_keys}

        stored.upsert(table(SCHEMA, *changes.items()))
        stored.replace(
            stored.read().where(col("id").eqNullSafe(deleted_key)), table(SCHEMA)
        )

        expected |= changes
        expected.pop(deleted_key, None)
        assert collect_as_dict(stored.read()) == expected

    later_version_types = {
        version_dir.name.split("-")[1] for version_dir in sorted(tmp_path.iterdir())[1:]
    }
    assert later_version_types == {"changes", compacted_as}
    active_files = stored.read().inputFiles() + stored.read(before=12).inputFiles()
    superseded_dirs = stored.superseded()
    assert superseded_dirs
    assert not any(
        version_dir in file for version_dir in superseded_dirs for file in active_files
    )


def test_versioned_upsert_is_idempotent(table, stored):
    stored.upsert(table(SCHEMA, (1, "first")), version=1)
    stored.upsert(table(SCHEMA, (1, "second")), version=2)

    stored.upsert(table(SCHEMA, (1, "replayed")), version=2)

    assert collect_as_dict(stored.read()) == {1: "second"}
    assert collect_as_dict(stored.read(before=2)) == {1: "first"}


def test_failed_write_preserves_previous_version(spark, table, stored):
    stored.upsert(table(SCHEMA, (1, "kept")), version=1)
    name_expr = when(col("id") == 3, raise_error("stop")).otherwise("lost")
    failing_df = spark.range(4).withColumns(
        {"name": name_expr, "id": col("id").cast("int")}
    )

    with pytest.raises(PySparkException):
        stored.upsert(failing_df, version=2)
    assert collect_as_dict(stored.read()) == {1: "kept"}

    stored.upsert(table(SCHEMA, (2, "finished")), version=2)
    assert collect_as_dict(stored.read()) == {1: "kept", 2: "finished"}


def test_replace_writes_only_changed_rows(spark, table, stored, tmp_path):
    stored.upsert(table(SCHEMA, (1, "same"), (2, "old"), (3, "gone"), (9, "outside")))

    stored.replace(
        stored.read().where("id < 9"), table(SCHEMA, (1, "same"), (2, None), (4, "new"))
    )

    assert collect_as_dict(stored.read()) == {
        1: "same",
        2: None,
        4: "new",
        9: "outside",
    }
    assert spark.read.parquet(str(next(tmp_path.glob("*-changes")))).count() == 3


def test_open_skips_initial_load_for_existing_table(spark, table, tmp_path, configure):
    configure("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    KeyedTable.open(spark, str(tmp_path), ["id"], lambda: table(SCHEMA, (1, "initial")))

    reopened = KeyedTable.open(
        spark, str(tmp_path), ["id"], lambda: pytest.fail("Built again")
    )

    assert collect_as_dict(reopened.read()) == {1: "initial"}


def test_cleanup_removes_only_superseded_versions_from_same_instance(
    spark, table, stored, tmp_path
):
    stored.upsert(table(SCHEMA, (0, "from an earlier run")))
    cleanup_table = KeyedTable(
        spark, stored.path, stored.schema, ["id"], compact_after=2, tidy=True
    )

    for version in range(1, 9):
        cleanup_table.upsert(table(SCHEMA, (version, "new")), version)

    assert [path.rpartition("/")[2] for path in cleanup_table.superseded()] == [
        "0000000000-full"
    ]
    assert len(list(tmp_path.iterdir())) <= 5
    assert [
        len(collect_as_dict(cleanup_table.read(before))) for before in (8, None)
    ] == [8, 9]


def test_read_since_prunes_earlier_season_partitions(spark, table, tmp_path):
    schema = "id int, season int"
    partitioned_table = KeyedTable(
        spark,
        tmp_path,
        StructType.fromDDL(schema),
        ["id", "season"],
        season_key="season",
    )
    partitioned_table.upsert(table(schema, (1, 2020), (2, 2024), (3, None), (4, None)))
    partitioned_table.replace(
        partitioned_table.read().where("id = 3"), table(schema, (3, 2020))
    )
    assert collect_as_dict(partitioned_table.read()) == {
        1: 2020,
        2: 2024,
        3: 2020,
        4: None,
    }

    for file in tmp_path.glob("*/_season=2020/*.parquet"):
        file.write_text("Damaged on purpose, so that reading it would fail.")

    assert collect_as_dict(partitioned_table.read(since=2024)) == {2: 2024, 4: None}
