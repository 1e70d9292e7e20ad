"""A persisted box score table that supports upserting corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from downfield.operators.corrections import superseding_corrections, latest_corrections
from downfield.sources.keyed_table import KeyedTable


class BoxScoreTable:
    """Box score table at `path`, initialized from `stats_df` if it does not exist yet.

    Each row records the ID of the correction that produced it, and a voided row is kept as a
    tombstone. A late-arriving older correction therefore cannot overwrite or restore a row.
    """

    def __init__(self, path: str, stats_df: DataFrame, tidy: bool = False):
        self._table = KeyedTable.open(
            stats_df.sparkSession,
            path,
            ["stat_id"],
            lambda: _add_correction_defaults(stats_df),
            tidy,
        )
        self.is_new = self._table.is_new

    def apply(self, corrections_df: DataFrame, version: int | None = None) -> None:
        """Upsert corrections. This is idempotent and independent of arrival order."""
        self._table.upsert(
            superseding_corrections(corrections_df, self._applied()), version
        )

    def add(self, stats_df: DataFrame) -> None:
        """Upsert newly ingested stat lines, skipping any whose correction arrived first."""
        self._table.upsert(
            _add_correction_defaults(stats_df).join(
                self._applied(), "stat_id", "left_anti"
            )
        )

    def restate(self, stats_df: DataFrame, corrections_df: DataFrame) -> None:
        """Atomically rebuild the table from only the given stat lines and corrections."""
        latest_corrections_df = latest_corrections(corrections_df)
        uncorrected_df = _add_correction_defaults(stats_df).join(
            latest_corrections_df, "stat_id", "left_anti"
        )
        self._table.replace(
            self._table.read(), uncorrected_df.unionByName(latest_corrections_df)
        )

    def lines(self) -> DataFrame:
        """Return the current non-voided stat lines; `correction_id` is null if uncorrected."""
        return self._table.read().where(~col("is_void")).drop("is_void")

    def _applied(self) -> DataFrame:
        return self._table.read().where(col("correction_id").isNotNull())


def _add_correction_defaults(stats_df: DataFrame) -> DataFrame:
    return stats_df.withColumns(
        {"correction_id": lit(None).cast("bigint"), "is_void": lit(False)}
    )
