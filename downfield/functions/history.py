"""Lag, lead and rolling features over a player's game history.

`player_window` is partitioned by player and ordered chronologically. Offsets count rows, not
calendar weeks, so they span bye weeks, injuries and season boundaries.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import avg, lag, lead

from downfield.columns import LABEL, MOMENTUM, POINTS

# Stats lagged by one game, in feature table column order.
LAGGED_STATS = (
    "ppr_points",
    "rec",
    "targets",
    "rec_yds",
    "rec_td",
    "target_share",
    "air_yards_share",
    "wopr",
    "receiving_air_yards",
)

# Stats averaged over previous games, in feature table column order.
AVERAGED_STATS = (
    "ppr_points",
    "rec_yds",
    "targets",
    "target_share",
    "air_yards_share",
    "wopr",
    "receiving_air_yards",
)

# Rolling window sizes, in games.
SHORT_SPAN, LONG_SPAN = SPANS = (3, 5)

LAG_FEATURES = {f"{stat}_prev_week": stat for stat in LAGGED_STATS}
ROLLING_FEATURES = {
    f"{stat}_rolling_{span}": (stat, span) for stat in AVERAGED_STATS for span in SPANS
}


def previous_games_window(player_window: WindowSpec, span: int) -> WindowSpec:
    """Return a frame over the previous `span` games, excluding the current row to avoid leakage."""
    return player_window.rowsBetween(-span, -1)


def label_column(player_window: WindowSpec) -> dict[str, Column]:
    """Build the label column: the player's points in the next game."""
    return {LABEL: lead(POINTS).over(player_window)}


def of_next_game(name: str) -> str:
    """Return the name of the lead column that holds the next game's value of `name`."""
    return f"next_{name}"


def next_game_columns(
    names: Iterable[str], player_window: WindowSpec
) -> dict[str, Column]:
    """Build a `next_<name>` lead column for each name, from the same game as the label."""
    return {of_next_game(name): lead(name).over(player_window) for name in names}


def lag_columns(
    available: Collection[str], player_window: WindowSpec
) -> dict[str, Column]:
    """Build a one-game lag column for each available stat. Nulls are propagated, not skipped."""
    return {
        name: lag(stat).over(player_window)
        for name, stat in LAG_FEATURES.items()
        if stat in available
    }


def rolling_columns(
    available: Collection[str], player_window: WindowSpec
) -> dict[str, Column]:
    """Build rolling means of each available stat, and momentum (last score minus the short mean).

    Null values count toward the window size, and one non-null value is enough to produce a mean.
    """
    frames = {span: previous_games_window(player_window, span) for span in SPANS}
    columns = {
        name: avg(stat).over(frames[span])
        for name, (stat, span) in ROLLING_FEATURES.items()
        if stat in available
    }
    if POINTS in available:
        columns[MOMENTUM] = lag(POINTS).over(player_window) - avg(POINTS).over(
            frames[SHORT_SPAN]
        )
    return columns
