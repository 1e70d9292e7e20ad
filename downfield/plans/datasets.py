"""Jobs that build labelled feature tables from the raw tables and export them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from downfield.operators.careers import DEFAULT_MIN_GAMES
from downfield.operators.inspection import (
    preview_sort_columns,
    log_summary,
    log_overview,
    shape,
)
from downfield.operators.joins import union_all
from downfield.operators.lines import RECEIVER
from downfield.plans.recipes import (
    PASS_CATCHER_POSITIONS,
    DEFAULT_STUDY,
    DEFAULT_EXPORT_CONFIG,
    TRAINING_CONFIG,
    FeatureConfig,
    ExportConfig,
    StudyConfig,
)
from downfield.runtime import files
from downfield.runtime.session import map_in_parallel
from downfield.runtime.workspace import resolve_job_dir, materialize
from downfield.sources.csv_files import add_record_numbers, write_csv
from downfield.sources.tables import Seasons, Sources


def training_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Seasons = None,
    position: str = RECEIVER,
    min_games: int | None = DEFAULT_MIN_GAMES,
    with_opportunity: bool = False,
    output_path: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Build one row per receiver game, with recent form, game context and next-game points.

    If `output_path` is set, the table is also exported as CSV, overwriting existing output. If
    `snapshot_dir` is set, the sources are read from snapshots so the build is reproducible.
    """
    config = FeatureConfig(
        seasons, [position], min_games, with_opportunity=with_opportunity
    )
    features_df = config.features(Sources(spark, data_dir, snapshot_dir))
    return write_csv(features_df, output_path) if output_path else features_df


def archive_training_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    position: str = RECEIVER,
    min_games: int | None = DEFAULT_MIN_GAMES,
) -> DataFrame:
    """Build the training table from the archive, which uses a legacy schema.

    That schema has no position, game or share columns. Positions are looked up in the players
    table, and features whose input columns are missing are omitted.
    """
    config = FeatureConfig(
        positions=[position],
        min_games=min_games,
        with_context=False,
        lines_table="archive_stats",
    )
    return config.features(Sources(spark, data_dir))


def modelling_dataset(
    spark: SparkSession, data_dir: str, *, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Build the input for all models: every labelled game in the study, with expected production."""
    return study.features(spark, data_dir)


def model_frame(
    spark: SparkSession, data_dir: str, *, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Build the model-ready table of IDs, split, numeric features and label, for complete rows only."""
    df = materialize(study.rows(spark, data_dir))
    log_summary("Shape of each split", shape(df, by=["split"]))
    return df


def train_eval_export(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: ExportConfig = DEFAULT_EXPORT_CONFIG,
    output_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Build a training set and an evaluation set from snapshots and export them as CSV.

    The sets are built independently, so no evaluation game leaks into a training label. Returns
    the union of both exports, with a `dataset` column identifying each row's set.
    """
    sources = Sources(spark, data_dir).frozen(snapshot_dir)
    job_dir = resolve_job_dir(
        spark, "train_eval_export", data_dir, output_dir, sets, snapshot_dir
    )
    exports = sets.export(sources, job_dir)
    map_in_parallel(
        spark, lambda name: log_overview(f"the {name} set", exports[name]), exports
    )
    return union_all(
        [df.select(lit(name).alias("dataset"), "*") for name, df in exports.items()]
    )


def ordered_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    build: FeatureConfig = TRAINING_CONFIG,
    output_path: str | None = None,
) -> DataFrame:
    """Export the training table as CSV part files, globally sorted by player and week.

    The sort order holds when the files are read in filename order. Returns the export as read
    back from storage, with each record's position in that order as the first column.
    """
    features_df = build.features(Sources(spark, data_dir))
    job_dir = resolve_job_dir(spark, "ordered_csv_export", data_dir, output_path, build)
    return add_record_numbers(
        write_csv(features_df, job_dir, preview_sort_columns(features_df))
    )


def position_training_datasets(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the training tables for wide receivers, tight ends and running backs in one pass.

    Each position is also exported as CSV to a directory named after it.
    """
    job_dir = resolve_job_dir(spark, "position_training_datasets", data_dir, output_dir)
    features_df = materialize(
        FeatureConfig(positions=PASS_CATCHER_POSITIONS).features(
            Sources(spark, data_dir)
        )
    )

    def export_position(position: str) -> None:
        write_csv(
            features_df.where(col("position") == position),
            files.join(job_dir, position),
        )

    map_in_parallel(spark, export_position, PASS_CATCHER_POSITIONS)
    return features_df
