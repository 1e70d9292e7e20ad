"""Helpers for inspecting and logging a DataFrame's shape and first rows."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import count, lit

from downfield.columns import (
    PLAYER_KEY_CANDIDATES,
    ROW_ID_COLUMNS,
    find_column,
    existing_columns,
)

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def shape(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `row_count` and `column_count`, overall or per group."""
    return df.groupBy(*by).agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def preview_sort_columns(df: DataFrame) -> list[str]:
    """Return the player, season, week and row ID columns that exist, or all columns if none do."""
    return (
        existing_columns(
            df,
            [find_column(df, PLAYER_KEY_CANDIDATES), "season", "week", *ROW_ID_COLUMNS],
        )
        or df.columns
    )


def preview(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `n` rows, ordered by `preview_sort_columns`."""
    return df.orderBy(*preview_sort_columns(df)).limit(n)


def log_summary(title: str, summary_df: DataFrame) -> None:
    """Collect and log a small DataFrame, such as a preview or per-split metrics."""
    _log_rows(title, summary_df.collect())


def log_overview(title: str, df: DataFrame) -> None:
    """Log a DataFrame's shape and first rows, computing both in a single pass."""
    observation = Observation()
    preview_rows = preview(
        df.observe(observation, count("*").alias("row_count"))
    ).collect()
    row_count = observation.get["row_count"] if preview_rows else 0
    _log_rows(
        f"Shape of {title}", [Row(row_count=row_count, column_count=len(df.columns))]
    )
    _log_rows(f"First rows of {title}", preview_rows)


def _log_rows(title: str, rows: Sequence[Row]) -> None:
    lines = (
        ", ".join(f"{name}={value!r}" for name, value in row.asDict().items())
        for row in rows
    )
    log.info("%s:\n  %s", title, "\n  ".join(lines))
