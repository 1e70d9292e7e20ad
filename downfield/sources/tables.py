"""Readers for the raw tables, each stored as a Parquet file or directory `<table>.parquet`."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from downfield.columns import MissingColumnError, require_columns
from downfield.runtime import files, workspace
from downfield.runtime.literals import create_empty_df
from downfield.sources.schemas import SCHEMAS
from downfield.sources.snapshots import get_or_create_snapshot, get_snapshot_name

log = logging.getLogger(__name__)

Seasons = Sequence[int] | None


class MissingTableError(FileNotFoundError):
    """Raised when a source table is not available."""


def require_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the path of a raw table, raising `MissingTableError` if it does not exist."""
    path = files.join(data_dir, f"{table_name}.parquet")
    if not files.exists(spark, path):
        raise MissingTableError(
            f"The table {table_name} is missing: there is nothing at {path}"
        )
    return path


@dataclass(frozen=True)
class Sources:
    """Reader for the tables in `data_dir`, optionally filtered to a list of seasons.

    If `snapshot_dir` is set, every read goes through a snapshot in that directory. `restated` maps
    table names to DataFrames that override the raw tables, such as corrected box scores. Tables in
    `switched_off` are treated as missing.
    """

    spark: SparkSession
    data_dir: str
    snapshot_dir: str | None = None
    restated: Mapping[str, DataFrame] = field(default_factory=dict)
    switched_off: frozenset[str] = frozenset()

    def frozen(self, snapshot_dir: str | None = None) -> "Sources":
        """Return a copy that reads through snapshots in the given or default directory."""
        resolved_dir = workspace.resolve_snapshot_dir(
            self.spark, self.data_dir, snapshot_dir
        )
        return replace(self, snapshot_dir=resolved_dir)

    def with_box_scores(self, box_scores_df: DataFrame) -> "Sources":
        """Return a copy that overrides the raw box scores with `box_scores_df`."""
        return replace(self, restated={**self.restated, "player_stats": box_scores_df})

    def without(self, name: str) -> "Sources":
        """Return a copy that treats the named table as missing."""
        return replace(self, switched_off=self.switched_off | {name})

    def table(self, name: str, seasons: Seasons = None) -> DataFrame:
        """Read a table, filtered to the given seasons but otherwise unmodified."""
        if name in self.switched_off:
            raise MissingTableError(f"The table {name} is switched off")
        if self.snapshot_dir is None:
            return self._pull(name, seasons)
        path = files.join(self.snapshot_dir, get_snapshot_name(name, seasons))
        return get_or_create_snapshot(
            self.spark, path, lambda: self._pull(name, seasons)
        )

    def if_available(self, name: str, seasons: Seasons = None) -> DataFrame | None:
        """Read an optional table, or return None if it is missing or empty.

        Also returns None if `seasons` is given and the table has no `season` column. A table that
        exists but cannot be read still fails the job.
        """
        try:
            df = self.table(name, seasons)
        except (MissingTableError, MissingColumnError) as error:
            log.warning("Carrying on without %s. %s", name, error)
            return None
        if df.select().isEmpty():
            log.warning("Carrying on without %s, which is empty", name)
            return None
        return df

    def player_stats(self, seasons: Seasons = None) -> DataFrame:
        """Read box scores, with one stat line per player and game."""
        return self.table("player_stats", seasons)

    def corrections(self) -> DataFrame:
        """Read corrections: stat lines that later extracts updated or voided."""
        return self.table("stat_corrections")

    def players(self) -> DataFrame:
        """Read the player dimension table, which has no season column."""
        return self.table("players")

    def schedules(self, seasons: Seasons = None) -> DataFrame:
        """Read game schedules, including venue, betting lines and weather."""
        return self.table("schedules", seasons)

    def injuries(self, seasons: Seasons = None) -> DataFrame:
        """Read pregame injury reports."""
        return self.table("injuries", seasons)

    def opportunity(self, seasons: Seasons = None) -> DataFrame:
        """Read expected production per player and week; empty if this optional table is missing."""
        try:
            return self.table("ff_opportunity", seasons)
        except MissingTableError:
            log.warning("ff_opportunity is missing and is treated as empty")
            return create_empty_df(self.spark, SCHEMAS["ff_opportunity"])

    def _pull(self, name: str, seasons: Seasons) -> DataFrame:
        df = self.restated[name] if name in self.restated else self._landed(name)
        if seasons is None:
            return df
        require_columns(df, ["season"], f"Cutting {name} to some seasons")
        return df.where(col("season").isin(list(seasons)))

    def _landed(self, name: str) -> DataFrame:
        path = require_table_path(self.spark, self.data_dir, name)
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            raise MissingTableError(
                f"The table {name} has no files in {path}"
            ) from error
