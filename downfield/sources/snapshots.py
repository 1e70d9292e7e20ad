"""Immutable snapshots of source tables, which keep builds reproducible when the source changes."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from downfield.runtime import files


def get_snapshot_name(table_name: str, seasons: Iterable[int] | None = None) -> str:
    """Return the table name, suffixed with the seasons it is filtered to, if any.

    The suffix is a list, not a range: 'injuries_2021-2023' does not include 2022.
    """
    if seasons is None:
        return table_name
    return f"{table_name}_{'-'.join(map(str, sorted(set(seasons))))}"


def get_or_create_snapshot(
    spark: SparkSession, path: str, load_source: Callable[[], DataFrame]
) -> DataFrame:
    """Return the snapshot at `path`, creating it from `load_source` on first use.

    A complete snapshot never expires and is read without accessing the source. A partial snapshot
    left by an interrupted job is rewritten.
    """
    if files.has_success_marker(spark, path):
        return spark.read.parquet(path)
    return files.write_table(load_source(), path)
