"""Configs for feature tables, model studies and exports, with methods to build each."""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from downfield.functions.calendar import SPLIT_SEASONS, TEST, TRAIN, VALIDATION
from downfield.functions.history import of_next_game
from downfield.operators.careers import DEFAULT_MIN_GAMES
from downfield.operators.feature_table import (
    build_feature_rows,
    select_build_inputs,
    build_labelled_careers,
    offensive_games,
    add_history_features,
)
from downfield.operators.inspection import preview_sort_columns
from downfield.operators.lines import RECEIVER
from downfield.operators.model_rows import DISPLAY_COLUMNS, to_model_rows
from downfield.operators.sequences import Sequences
from downfield.runtime import files
from downfield.runtime.session import run_in_parallel, map_in_parallel
from downfield.runtime.workspace import materialize
from downfield.sources.csv_files import write_csv
from downfield.sources.snapshots import get_or_create_snapshot, get_snapshot_name
from downfield.sources.tables import Seasons, Sources


@dataclass(frozen=True)
class FeatureConfig:
    """Configuration for building a feature table.

    Attributes:
        seasons: Seasons to filter all inputs to first, so labels and history never use others.
        positions: Positions to include. A player with several has a separate career for each.
        min_games: Minimum labelled games required to keep a player-season; 0 disables the filter.
        with_context: Whether to add venue, betting lines and weather, if a schedule is available.
        with_opportunity: Whether to add expected-production metrics, if that source is available.
        keep_unlabelled: Whether to keep games without a label, such as each player's latest.
        from_next_game: Columns to copy, as `next_<name>`, from the game that supplies the label.
        lines_table: Name of the box score table.
    """

    seasons: Seasons = None
    positions: Sequence[str] = (RECEIVER,)
    min_games: int | None = DEFAULT_MIN_GAMES
    with_context: bool = True
    with_opportunity: bool = False
    keep_unlabelled: bool = False
    from_next_game: Sequence[str] = ()
    lines_table: str = "player_stats"

    def careers(self, sources: Sources) -> Sequences:
        """Build the labelled game sequences, before any features are added."""
        stats_df = sources.table(self.lines_table, self.seasons)
        if "position" in stats_df.columns:
            games_df = offensive_games(stats_df, self.positions)
        else:
            # Materialize so the join runs once and its skewed key can be split: a window directly
            # after a join on the player would make Spark keep each player in a single task.
            with_position_df = offensive_games(
                stats_df, self.positions, sources.if_available("players")
            )
            games_df = materialize(select_build_inputs(with_position_df))
        return build_labelled_careers(
            games_df,
            self.min_games,
            keep_unlabelled=self.keep_unlabelled,
            per=self._grouping,
            from_next_game=self.from_next_game,
        )

    def games(self, sources: Sources) -> DataFrame:
        """Return the games with their labels and history features."""
        return add_history_features(self.careers(sources))

    def features(
        self, sources: Sources, selected_games_df: DataFrame | None = None
    ) -> DataFrame:
        """Build the feature table, or only the rows for `selected_games_df`, which is cheaper."""

        def load_optional_table(name: str, enabled: bool) -> DataFrame | None:
            return sources.if_available(name, self.seasons) if enabled else None

        games_df, schedules_df, opportunity_df = run_in_parallel(
            sources.spark,
            lambda: (
                self.games(sources) if selected_games_df is None else selected_games_df
            ),
            lambda: load_optional_table("schedules", self.with_context),
            lambda: load_optional_table("ff_opportunity", self.with_opportunity),
        )
        leading_columns = [*self._grouping, *map(of_next_game, self.from_next_game)]
        stats_df = (
            sources.table(self.lines_table, self.seasons)
            if self.with_opportunity
            else None
        )
        return build_feature_rows(
            games_df, schedules_df, opportunity_df, leading_columns, origin=stats_df
        )

    @property
    def _grouping(self) -> list[str]:
        return ["position"] if len(self.positions) > 1 else []


@dataclass(frozen=True)
class StudyConfig:
    """Configuration for the train, validation and test data of a model study.

    All labelled games in these seasons are included, with no minimum number of games per player.

    Attributes:
        snapshot_dir: Directory of source snapshots to read through, for reproducibility.
        features_dir: Directory to cache the feature table in on first use. Later jobs with the
            same config reuse it instead of rebuilding it.
    """

    positions: Sequence[str] = (RECEIVER,)
    train_seasons: Sequence[int] = SPLIT_SEASONS[TRAIN]
    validation_seasons: Sequence[int] = SPLIT_SEASONS[VALIDATION]
    test_seasons: Sequence[int] = SPLIT_SEASONS[TEST]
    with_opportunity: bool = True
    snapshot_dir: str | None = None
    features_dir: str | None = None

    def __post_init__(self) -> None:
        seasons = self.build.seasons
        if len(set(seasons)) < len(seasons):
            raise ValueError(
                "A season can belong to only one of train, validation and test"
            )

    @property
    def splits(self) -> dict[str, Sequence[int]]:
        """Mapping of split name to its seasons."""
        seasons = (self.train_seasons, self.validation_seasons, self.test_seasons)
        return dict(zip((TRAIN, VALIDATION, TEST), seasons, strict=True))

    @property
    def build(self) -> FeatureConfig:
        """The config used to build the study's feature table."""
        seasons = [*self.train_seasons, *self.validation_seasons, *self.test_seasons]
        return FeatureConfig(
            seasons, self.positions, min_games=0, with_opportunity=self.with_opportunity
        )

    def sources(self, spark: SparkSession, data_dir: str) -> Sources:
        """Return the source tables in `data_dir`, read through snapshots if configured."""
        return Sources(spark, data_dir, self.snapshot_dir)

    def features(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return the feature table, including incomplete rows."""
        build_features = functools.partial(
            self.build.features, self.sources(spark, data_dir)
        )
        if not self.features_dir:
            return build_features()
        prefix = "-".join(
            [*self.positions, "opportunity" if self.with_opportunity else "usage"]
        )
        snapshot_name = get_snapshot_name(prefix, self.build.seasons)
        return get_or_create_snapshot(
            spark, files.join(self.features_dir, snapshot_name), build_features
        )

    def rows(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return the model rows: the complete rows of the feature table, each with its split."""
        return to_model_rows(self.features(spark, data_dir), self.splits)

    def stored_rows(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Materialize the model rows for repeated reads, dropping the name and team columns."""
        return materialize(self.rows(spark, data_dir).drop(*DISPLAY_COLUMNS))


@dataclass(frozen=True)
class ExportConfig:
    """Configuration for exporting the training and evaluation feature tables as CSV.

    If `ordered` is set, each export is sorted by player and week across its part files, when they
    are read in filename order.
    """

    training_seasons: Sequence[int] = (2021, 2022, 2023, 2024)
    evaluation_seasons: Sequence[int] = (2025,)
    ordered: bool = False

    @property
    def seasons(self) -> dict[str, Sequence[int]]:
        """Mapping of dataset name to its seasons."""
        return {
            "training": self.training_seasons,
            "evaluation": self.evaluation_seasons,
        }

    def export(self, sources: Sources, output_dir: str) -> dict[str, DataFrame]:
        """Write each dataset to a subdirectory named after it, and return the data read back."""

        def export_dataset(name: str) -> DataFrame:
            features_df = FeatureConfig(self.seasons[name], min_games=0).features(
                sources
            )
            sort_columns = preview_sort_columns(features_df) if self.ordered else ()
            return write_csv(features_df, files.join(output_dir, name), sort_columns)

        exported_dfs = map_in_parallel(sources.spark, export_dataset, self.seasons)
        return dict(zip(self.seasons, exported_dfs, strict=True))


PASS_CATCHER_POSITIONS = (RECEIVER, "TE", "RB")

TRAINING_CONFIG = FeatureConfig()
DEFAULT_STUDY = StudyConfig()
DEFAULT_EXPORT_CONFIG = ExportConfig()
