"""Prepare the feature table for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from downfield.columns import (
    LABEL,
    PLAYER_ID_ALIASES,
    ROW_ID_COLUMNS,
    keep,
    numeric_columns,
    existing_columns,
)
from downfield.functions.calendar import SPLIT_SEASONS, Splits, split_for_season
from downfield.functions.history import SHORT_SPAN
from downfield.functions.numeric import all_finite

# Columns that identify a model row. They are never used as features, even if numeric.
ID_COLUMNS = (
    "position",
    *ROW_ID_COLUMNS,
    *PLAYER_ID_ALIASES,
    "player_name",
    "player_display_name",
    "season",
    "week",
    "team",
    "opponent_team",
    "home_away",
    "split",
)

# The subset of ID columns used only for display.
DISPLAY_COLUMNS = (
    "player_name",
    "player_display_name",
    "team",
    "opponent_team",
    "home_away",
)


def get_feature_names(rows: DataFrame) -> list[str]:
    """Return the names of all numeric columns except the IDs and the label."""
    return numeric_columns(rows, excluding=[*ID_COLUMNS, LABEL])


def select_ids_features_and_label(rows: DataFrame) -> DataFrame:
    """Select the ID, feature and label columns, in that order."""
    return keep(rows, [*ID_COLUMNS, *get_feature_names(rows), LABEL])


def filter_rows_with_history(rows: DataFrame) -> DataFrame:
    """Keep rows whose short-window rolling means are all non-null. One prior game is enough."""
    for col_name in rows.columns:
        if col_name.endswith(f"_rolling_{SHORT_SPAN}"):
            rows = rows.where(col(col_name).isNotNull())
    return rows


def filter_complete_rows(rows: DataFrame) -> DataFrame:
    """Keep rows whose features and label are all finite. Missing values are not imputed."""
    return rows.where(all_finite([*get_feature_names(rows), LABEL]))


def add_split(rows: DataFrame, splits: Splits = SPLIT_SEASONS) -> DataFrame:
    """Add the `split` column and drop seasons that are not assigned to a split.

    Rows are assigned by their own season, so the label of a player's last row in one split can
    come from the next split.
    """
    return rows.withColumn("split", split_for_season("season", splits)).where(
        col("split").isNotNull()
    )


def filter_by_split(rows: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given splits."""
    return rows.where(col("split").isin(*splits))


def to_model_rows(features_df: DataFrame, splits: Splits = SPLIT_SEASONS) -> DataFrame:
    """Drop incomplete rows, assign splits by season, and select the IDs, features and label."""
    return select_ids_features_and_label(
        add_split(filter_complete_rows(features_df), splits)
    )


def deterministic_uniform(rows: DataFrame, *seeds: Column | str | int) -> Column:
    """Return a pseudorandom value in [0, 1) for each row, independent across different seeds.

    The value is a hash of the row's IDs, or of the whole row if there are no ID columns, so it is
    stable across runs, task retries and changes in partitioning.
    """
    row_hash = xxhash64(
        *(existing_columns(rows, ROW_ID_COLUMNS) or rows.columns), *map(lit, seeds)
    )
    return shiftrightunsigned(row_hash, 11) / 2.0**53
