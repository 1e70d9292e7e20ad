"""Column expressions for the football calendar (season, week) and for UTC dates and durations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    expr,
    floor,
    unix_micros,
    unix_seconds,
    when,
)

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

Splits = Mapping[str, Sequence[int]]

# Default seasons for each dataset split.
SPLIT_SEASONS = {
    TRAIN: tuple(range(2015, 2022)),
    VALIDATION: (2022,),
    TEST: (2023, 2024),
}

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
_SECONDS_PER_DAY = 86_400


def split_for_season(season_col: str, splits: Splits = SPLIT_SEASONS) -> Column:
    """Return the name of the split that contains the season, or null if none does."""
    return coalesce(
        *(
            when(col(season_col).isin(list(seasons)), name)
            for name, seasons in splits.items()
        )
    )


def is_before(season: int, week: int) -> Column:
    """Return a predicate for rows strictly before the given season and week."""
    return expr(f"season < {season:d} OR (season = {season:d} AND week < {week:d})")


def is_regular_season() -> Column:
    """Return a predicate for regular-season rows, excluding the playoffs."""
    return col("season_type") == "REG"


def utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(ts_col) / _SECONDS_PER_DAY).cast("int")
    )


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)
