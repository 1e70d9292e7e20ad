"""Jobs that load, snapshot, export and preview the source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from downfield.operators.inspection import PREVIEW_ROWS, preview, log_overview, shape
from downfield.operators.joins import union_all
from downfield.operators.lines import filter_by_positions, select_receiver_fields
from downfield.plans.recipes import DEFAULT_EXPORT_CONFIG, ExportConfig
from downfield.runtime.session import map_in_parallel
from downfield.runtime.workspace import resolve_job_dir
from downfield.sources.csv_files import write_csv
from downfield.sources.snapshots import get_snapshot_name
from downfield.sources.tables import Seasons, Sources

SEASONAL_TABLES = ("player_stats", "schedules", "injuries", "ff_opportunity")


def scan_weekly_stats(
    spark: SparkSession, data_dir: str, *, seasons: Seasons = None
) -> DataFrame:
    """Load the box scores for the given seasons (all by default)."""
    return Sources(spark, data_dir).player_stats(seasons)


def scan_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the players table."""
    return Sources(spark, data_dir).players()


def scan_schedules(
    spark: SparkSession, data_dir: str, *, seasons: Seasons = None
) -> DataFrame:
    """Load the game schedules for the given seasons (all by default)."""
    return Sources(spark, data_dir).schedules(seasons)


def scan_optional_opportunity(
    spark: SparkSession, data_dir: str, *, seasons: Seasons = None
) -> DataFrame:
    """Load expected production for the given seasons (all by default); empty if unavailable."""
    return Sources(spark, data_dir).opportunity(seasons)


def scan_injuries(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Seasons = (2023, 2021),
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Load injury reports for the given seasons from a snapshot, creating it on first use."""
    return Sources(spark, data_dir).frozen(snapshot_dir).injuries(seasons)


def snapshot_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "player_stats",
    seasons: Seasons = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Snapshot a table unless a snapshot already exists, and return the snapshot's contents."""
    return Sources(spark, data_dir).frozen(snapshot_dir).table(table, seasons)


def snapshot_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: ExportConfig = DEFAULT_EXPORT_CONFIG,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Snapshot every source for the training and evaluation seasons, and return a size summary.

    Completed snapshots are skipped, so a rerun resumes an interrupted run. The result has one row
    per snapshot and season; the players table has a single row with a null season.
    """
    sources = Sources(spark, data_dir).frozen(snapshot_dir)

    def snapshot_and_summarize(spec: tuple[str, Seasons]) -> DataFrame:
        table, seasons = spec
        is_optional = table == "ff_opportunity"
        snapshot_df = (
            sources.opportunity(seasons)
            if is_optional
            else sources.table(table, seasons)
        )
        if seasons is None:
            shape_df = shape(snapshot_df).select(
                lit(None).cast("int").alias("season"), "*"
            )
        else:
            shape_df = shape(snapshot_df, by=["season"])
        return shape_df.select(
            lit(get_snapshot_name(table, seasons)).alias("snapshot"), "*"
        )

    specs = [
        (table, seasons)
        for table in SEASONAL_TABLES
        for seasons in sets.seasons.values()
    ]
    return union_all(
        map_in_parallel(spark, snapshot_and_summarize, [*specs, ("players", None)])
    )


def export_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "player_stats",
    output_path: str | None = None,
) -> DataFrame:
    """Export a source table as CSV, overwriting previous output, and return the data read back."""
    df = Sources(spark, data_dir).table(table)
    return write_csv(
        df, resolve_job_dir(spark, "export_table", data_dir, output_path, table)
    )


def receiver_exploration(
    spark: SparkSession, data_dir: str, *, seasons: Sequence[int] = (2023, 2024)
) -> DataFrame:
    """Return raw wide receiver stat lines for the given seasons, with receiver columns only."""
    receivers_df = select_receiver_fields(
        filter_by_positions(Sources(spark, data_dir).player_stats(seasons))
    )
    log_overview("the receiver lines", receivers_df)
    return receivers_df


def ordered_preview(
    spark: SparkSession, data_dir: str, *, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `count` stat lines, ordered by player, season and week."""
    return preview(Sources(spark, data_dir).player_stats(), count)
