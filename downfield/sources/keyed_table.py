"""A versioned, merge-on-read Parquet table that supports inserts, updates and deletes.

    <path>/0000000000-full       full snapshot as of version 0
    <path>/0000000016-merged     net changes from that snapshot through version 16
    <path>/0000000017-changes    rows upserted or deleted in version 17

A version is committed once Spark writes its success marker, and is immutable from then on. An
interrupted job therefore leaves the previous version readable, and rewriting a committed version
is a no-op, which makes micro-batch replays idempotent. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Sequence
from enum import IntEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from downfield.columns import keep, require_columns
from downfield.operators.joins import null_safe_join, union_all
from downfield.operators.ranking import last_per_key
from downfield.runtime import files
from downfield.runtime.literals import create_empty_df

_DELETED, _SEASON = "_deleted", "_season"
_VERSION_DIR_PATTERN = re.compile(r"(\d+)-(changes|merged|full)")

# Compaction writes a new full snapshot only when the deltas exceed this fraction of its size.
_REWRITE_THRESHOLD = 0.2


class _VersionKind(IntEnum):
    CHANGES, MERGED, FULL = range(3)


class _VersionDir(NamedTuple):
    version: int
    kind: _VersionKind


class KeyedTable:
    """A persisted table with one row per key. Keys are compared with null-safe equality.

    Write cost is proportional to the number of changed rows. Deltas are compacted every
    `compact_after` writes to limit how many a read has to merge.

    Args:
        season_key: Key column to partition each version by, so that reads with `since` can prune
            the partitions of earlier seasons.
        tidy: Whether to delete versions written by this instance once they are superseded. If set,
            a DataFrame read from the table must be consumed before the second write after the read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 16,
        season_key: str | None = None,
        tidy: bool = False,
    ):
        if season_key and season_key not in keys:
            raise ValueError(
                f"{season_key} must be a key, so that no row moves between seasons"
            )
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self.season_key = season_key
        self.tidy = tidy
        self.is_new = False
        self._removable: dict[str, files.ManagedDirectory] = {}

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        load_initial: Callable[[], DataFrame],
        tidy: bool = False,
    ) -> "KeyedTable":
        """Open the table at `path`, or create version 0 from `load_initial` and set `is_new`."""
        table = cls(spark, path, StructType(), keys, tidy=tidy)
        if active_dirs := table._live_folders():
            table.schema = spark.read.parquet(table._path_of(active_dirs[0])).schema
        else:
            initial_df = load_initial()
            table.schema, table.is_new = initial_df.schema, True
            table.upsert(initial_df, version=0)
        return table

    def read(self, before: int | None = None, since: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were prior to version `before`.

        With `since`, return only rows whose `season_key` is null or at least `since`.
        """
        active_dirs = self._live_folders(before)
        if not active_dirs:
            return create_empty_df(self.spark, self.schema)
        base_dir, *delta_dirs = active_dirs
        if not delta_dirs:
            return self._load(base_dir, since)
        changed_keys_df = union_all(
            [self._load(d, since).select(*self.keys) for d in delta_dirs]
        )
        unchanged_df = null_safe_join(
            self._load(base_dir, since), changed_keys_df, self.keys, "left_anti"
        )
        return unchanged_df.unionByName(
            _drop_tombstones(self._net_changes(delta_dirs, since))
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or update rows by key. Keys must be unique within `df`."""
        require_columns(df, self.schema.names, f"Writing to {self.path}")
        self._commit(
            keep(df, self.schema.names).withColumn(_DELETED, lit(False)), version
        )

    def replace(
        self, old_df: DataFrame, new_df: DataFrame, version: int | None = None
    ) -> None:
        """Replace `old_df`, a subset of the current rows, with `new_df`, writing only the diff."""
        old_row, new_row = col("_old"), col("_new")
        key = struct(*self.keys).alias("_key")
        row = struct(*self.schema.names)
        changes_df = (
            old_df.select(key, row.alias("_old"))
            .join(new_df.select(key, row.alias("_new")), "_key", "full")
            .where(~old_row.eqNullSafe(new_row))
            .select(
                coalesce(new_row, old_row).alias("_row"),
                new_row.isNull().alias(_DELETED),
            )
        )
        self._commit(changes_df.select("_row.*", _DELETED), version)

    def superseded(self) -> list[str]:
        """Return the paths of version directories that a retention policy can safely delete.

        The previous version is retained in case a stream replays its last micro-batch.
        """
        active_dirs = self._live_folders()
        current_version = active_dirs[-1].version if active_dirs else 0
        retained_dirs = {*active_dirs, *self._live_folders(before=current_version)}
        older_dirs = (d for d in self._folders() if d.version < current_version)
        return [self._path_of(d) for d in older_dirs if d not in retained_dirs]

    def _commit(self, changes_df: DataFrame, version: int | None) -> None:
        active_dirs = self._live_folders()
        if not active_dirs:
            self._write(
                _drop_tombstones(changes_df),
                _VersionDir(version or 0, _VersionKind.FULL),
            )
        elif version is None or version > active_dirs[-1].version:
            self._write(
                changes_df,
                _VersionDir(
                    version or active_dirs[-1].version + 1, _VersionKind.CHANGES
                ),
            )
            if len(active_dirs) >= self.compact_after:
                self._compact()
        if self.tidy:
            for path in self._removable.keys() & self.superseded():
                self._removable.pop(path).remove()

    def _compact(self) -> None:
        base_dir, *delta_dirs = self._live_folders()
        if sum(map(self._size_of, delta_dirs)) > _REWRITE_THRESHOLD * self._size_of(
            base_dir
        ):
            self._write(
                self.read(), _VersionDir(delta_dirs[-1].version, _VersionKind.FULL)
            )
        else:
            self._write(
                self._net_changes(delta_dirs),
                _VersionDir(delta_dirs[-1].version, _VersionKind.MERGED),
            )

    def _net_changes(
        self, delta_dirs: Sequence[_VersionDir], since: int | None = None
    ) -> DataFrame:
        if len(delta_dirs) == 1:
            return self._load(delta_dirs[0], since)
        delta_dfs = [
            self._load(d, since).withColumn("_version", lit(d.version))
            for d in delta_dirs
        ]
        return last_per_key(union_all(delta_dfs), self.keys, ["_version"]).drop(
            "_version"
        )

    def _folders(self) -> list[_VersionDir]:
        matches = map(
            _VERSION_DIR_PATTERN.fullmatch, files.list_directory(self.spark, self.path)
        )
        return sorted(
            _VersionDir(int(m[1]), _VersionKind[m[2].upper()]) for m in matches if m
        )

    def _live_folders(self, before: int | None = None) -> list[_VersionDir]:
        """Return the latest committed full snapshot, followed by the committed deltas after it."""
        active_dirs = []
        for version_dir in reversed(self._folders()):
            is_too_new = before is not None and version_dir.version >= before
            is_compacted = (
                active_dirs
                and active_dirs[0].kind is _VersionKind.MERGED
                and version_dir.kind is not _VersionKind.FULL
            )
            if (
                is_too_new
                or is_compacted
                or not files.has_success_marker(self.spark, self._path_of(version_dir))
            ):
                continue
            active_dirs.insert(0, version_dir)
            if version_dir.kind is _VersionKind.FULL:
                break
        return active_dirs

    def _path_of(self, version_dir: _VersionDir) -> str:
        return files.join(
            self.path, f"{version_dir.version:010d}-{version_dir.kind.name.lower()}"
        )

    def _size_of(self, version_dir: _VersionDir) -> int:
        return files.size(self.spark, self._path_of(version_dir))

    def _load(self, version_dir: _VersionDir, since: int | None = None) -> DataFrame:
        schema = StructType(list(self.schema))
        if version_dir.kind is not _VersionKind.FULL:
            schema.add(_DELETED, "boolean")
        if self.season_key:
            schema.add(_SEASON, "integer")
        df = self.spark.read.schema(schema).parquet(self._path_of(version_dir))
        if since is not None:
            df = df.where(col(_SEASON).isNull() | (col(_SEASON) >= since))
        return df.drop(_SEASON)

    def _write(self, df: DataFrame, version_dir: _VersionDir) -> None:
        path = self._path_of(version_dir)
        if self.tidy and not files.exists(self.spark, path):
            self._removable[path] = files.ManagedDirectory(self.spark, path)
        partition_cols = {_SEASON: col(self.season_key)} if self.season_key else {}
        writer = files.create_overwrite_writer(df.withColumns(partition_cols), path)
        writer.partitionBy(*partition_cols).format("parquet").save()


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.where(~col(_DELETED)).drop(_DELETED)
