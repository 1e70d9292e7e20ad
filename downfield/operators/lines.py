"""Row-level cleaning, filtering and scoring of box-score stat lines."""

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from downfield.columns import LINE_ID_ALIASES, POINTS, keep, existing_columns
from downfield.functions.scoring import POINT_VALUES, ppr_points, sum_stats

RECEIVER = "WR"

# Maps source column names for the scoring stats to the short names used downstream.
STAT_COLUMN_RENAMES = {
    "receptions": "rec",
    "receiving_yards": "rec_yds",
    "receiving_tds": "rec_td",
}

# Stats that indicate involvement on offense and in the return game, respectively.
OFFENSE_STATS = ("targets", "rec", "receptions", "carries")
RETURN_STATS = (
    "kickoff_return_yards",
    "kickoff_return_tds",
    "punt_return_yards",
    "punt_return_tds",
    "lateral_return_yards",
    "lateral_return_tds",
)

# Source box-score columns relevant to receivers, in display order.
RECEIVER_COLUMNS = (
    "player_id",
    "player_name",
    "player_display_name",
    "position",
    "position_group",
    "headshot_url",
    "season",
    "week",
    "season_type",
    "game_id",
    "team",
    "opponent_team",
    "fantasy_points_ppr",
    "fantasy_points",
    "targets",
    "receptions",
    "receiving_yards",
    "receiving_tds",
    "receiving_fumbles",
    "receiving_fumbles_lost",
    "receiving_air_yards",
    "receiving_yards_after_catch",
    "receiving_first_downs",
    "receiving_epa",
    "receiving_2pt_conversions",
    "target_share",
    "air_yards_share",
    "wopr",
    "ryoe",
    "ryoe_perception",
    "adot",
    "ryoe_allowed",
    "ryoe_pass",
    "ryoe_run",
    "pacr",
    "racr",
    "carries",
    "rushing_yards",
    "rushing_tds",
    "rushing_fumbles",
    "rushing_fumbles_lost",
    "rushing_first_downs",
    "rushing_epa",
    "rushing_2pt_conversions",
    "lateral_receptions",
    "lateral_rush_yards",
    "lateral_rush_tds",
    "lateral_return_yards",
    "lateral_return_tds",
    "kickoff_return_yards",
    "kickoff_return_tds",
    "punt_return_yards",
    "punt_return_tds",
)


def normalize_stat_names(lines: DataFrame) -> DataFrame:
    """Rename scoring stats to their short names, skipping any whose short name already exists."""
    existing_names = existing_columns(lines, STAT_COLUMN_RENAMES.values())
    return lines.withColumnsRenamed(
        {
            name: short_name
            for name, short_name in STAT_COLUMN_RENAMES.items()
            if short_name not in existing_names
        }
    )


def add_fantasy_points(lines: DataFrame) -> DataFrame:
    """Add `ppr_points`, or return the input unchanged if a scoring column is missing."""
    if len(existing_columns(lines, POINT_VALUES)) < len(POINT_VALUES):
        return lines
    return lines.withColumn(POINTS, ppr_points())


def score_stat_lines(lines: DataFrame) -> DataFrame:
    """Normalize the stat names of raw stat lines and add fantasy points."""
    return add_fantasy_points(normalize_stat_names(lines))


def filter_by_positions(
    lines: DataFrame, positions: Sequence[str] = (RECEIVER,)
) -> DataFrame:
    """Filter by exact position match. Warn and keep all rows if `position` is missing."""
    if "position" not in lines.columns:
        warnings.warn(
            "No source gives a position, so all players are kept", stacklevel=2
        )
        return lines
    return lines.where(col("position").isin(list(positions)))


def get_scored_receiver_lines(lines: DataFrame) -> DataFrame:
    """Return wide receiver stat lines with non-null points, including return-only games."""
    return score_stat_lines(filter_by_positions(lines)).where(col(POINTS).isNotNull())


def add_activity_totals(lines: DataFrame) -> DataFrame:
    """Add `offense_total` and `return_total`, each summed over the available stat columns."""
    return lines.withColumns(
        {
            "offense_total": sum_stats(existing_columns(lines, OFFENSE_STATS)),
            "return_total": sum_stats(existing_columns(lines, RETURN_STATS)),
        }
    )


def is_active(lines: DataFrame) -> Column:
    """Return a predicate that is false for games with return gains but no offensive involvement.

    Return-only games say nothing about the player as a receiver, whereas a game with no activity
    is a true zero and counts as active. All rows count as active if the columns needed to
    distinguish the two cases are missing.
    """
    offense_cols = existing_columns(lines, OFFENSE_STATS)
    return_cols = existing_columns(lines, RETURN_STATS)
    if not (offense_cols and return_cols):
        return lit(True)
    return (sum_stats(offense_cols) > 0) | (sum_stats(return_cols) <= 0)


def drop_return_only(lines: DataFrame) -> DataFrame:
    """Drop games in which a player only returned kicks."""
    return lines.where(is_active(lines))


def select_receiver_fields(lines: DataFrame) -> DataFrame:
    """Select the ID and the available receiver columns from raw stat lines."""
    return keep(lines, [*LINE_ID_ALIASES, *RECEIVER_COLUMNS])
