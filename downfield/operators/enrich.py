"""Enrich stat lines with position, game context and expected production from lookup tables.

A missing or empty lookup table is passed as None, which leaves the stat lines unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from downfield.columns import (
    PLAYER_ID_ALIASES,
    PLAYER_WEEK_KEYS,
    POSITION_ALIASES,
    find_column,
    keep,
    numeric_columns,
    existing_columns,
    resolve_column,
)
from downfield.functions.situation import dome_flag, home_flag
from downfield.operators.joins import salted_left_join
from downfield.operators.ranking import first_per_key

# Schedule columns that are known before kickoff.
SCHEDULE_FIELDS = (
    "home_team",
    "away_team",
    "spread_line",
    "total_line",
    "roof",
    "surface",
    "temp",
    "wind",
)

# Column name substrings that identify expected-production metrics, and the maximum number to use.
METRIC_NAME_KEYWORDS = ("fantasy", "expected", "x_", "xp_", "proj", "opportunity")
MAX_OPPORTUNITY_METRICS = 8


def registered_positions(players: DataFrame) -> DataFrame:
    """Return the distinct (player ID, `position`) pairs. A player can have multiple positions."""
    player_col = resolve_column(players, PLAYER_ID_ALIASES, "The player register")
    position_col = resolve_column(players, POSITION_ALIASES, "The player register")
    return players.select(player_col, col(position_col).alias("position")).distinct()


def add_position(lines: DataFrame, players: DataFrame | None) -> DataFrame:
    """Join `position` from `players` if `lines` has no position column, one row per position.

    The inner join drops lines whose player is not in `players`. It is skipped if `players` has
    no ID or position column.
    """
    if position_col := find_column(lines, POSITION_ALIASES):
        return (
            lines
            if position_col == "position"
            else lines.withColumnRenamed(position_col, "position")
        )
    if players is None or not (
        find_column(players, PLAYER_ID_ALIASES)
        and find_column(players, POSITION_ALIASES)
    ):
        return lines
    player_col = resolve_column(lines, PLAYER_ID_ALIASES, "Looking up positions")
    positions_df = registered_positions(players).toDF(player_col, "position")
    return keep(lines.join(positions_df, player_col), [*lines.columns, "position"])


def deduplicate_schedules(schedules: DataFrame, *fields: str) -> DataFrame:
    """Return `fields` from the first schedule row of each game, including any null values.

    Rows are ordered by `schedule_id`, or by the fields themselves if that column is absent.
    """
    order_cols = existing_columns(schedules, ["schedule_id"]) or ["game_id", *fields]
    selected_df = schedules.select(*dict.fromkeys(["game_id", *fields, *order_cols]))
    return first_per_key(selected_df, ["game_id"], order_cols).select(
        "game_id", *fields
    )


def add_kickoff(lines: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add `kickoff_at` to each stat line, or null if its game is not in `schedules`."""
    return lines.join(deduplicate_schedules(schedules, "kickoff_at"), "game_id", "left")


def add_game_context(
    lines: DataFrame,
    schedules: DataFrame | None,
    fields: tuple[str, ...] = SCHEDULE_FIELDS,
) -> DataFrame:
    """Add schedule fields and the home and dome flags, keeping exactly one row per stat line."""
    if schedules is None or not all(
        "game_id" in df.columns for df in (lines, schedules)
    ):
        return lines
    new_cols = [
        name
        for name in existing_columns(schedules, fields)
        if name not in lines.columns
    ]
    joined_df = lines.join(
        deduplicate_schedules(schedules, *new_cols), "game_id", "left"
    )
    flags = {}
    if {"team", "home_team"} <= set(joined_df.columns):
        flags["is_home"] = home_flag()
    if "roof" in joined_df.columns:
        flags["is_dome"] = dome_flag()
    return keep(joined_df.withColumns(flags), [*lines.columns, *new_cols, *flags])


def find_opportunity_metrics(opportunity: DataFrame) -> list[str]:
    """Infer the expected-production metric columns from the schema.

    Returns up to `MAX_OPPORTUNITY_METRICS` numeric columns whose names contain one of
    `METRIC_NAME_KEYWORDS`, falling back to the first numeric columns if none match.
    """
    candidate_cols = numeric_columns(
        opportunity, excluding=[*PLAYER_WEEK_KEYS, "opp_id"]
    )
    matching_cols = [
        name
        for name in candidate_cols
        if any(keyword in name.lower() for keyword in METRIC_NAME_KEYWORDS)
    ]
    return (matching_cols or candidate_cols)[:MAX_OPPORTUNITY_METRICS]


def add_opportunity(
    lines: DataFrame, opportunity: DataFrame | None, origin: DataFrame | None = None
) -> DataFrame:
    """Left join each stat line to all expected-production rows for its player and week.

    Unmatched lines get null metrics. The join is skipped if either side lacks a join key, and
    metrics never overwrite existing columns. If `lines` is expensive to compute, pass its upstream
    DataFrame as `origin` to detect skewed player-week keys from that instead.
    """
    if opportunity is None:
        return lines
    if not all(set(PLAYER_WEEK_KEYS) <= set(df.columns) for df in (lines, opportunity)):
        return lines
    metric_cols = [
        name
        for name in find_opportunity_metrics(opportunity)
        if name not in lines.columns
    ]
    if not metric_cols:
        return lines
    new_cols = [*existing_columns(opportunity, ["opp_id"]), *metric_cols]
    join_keys = [
        col(key).try_cast(lines.schema[key].dataType).alias(key)
        for key in PLAYER_WEEK_KEYS
    ]
    joined_df = salted_left_join(
        lines, opportunity.select(*join_keys, *new_cols), PLAYER_WEEK_KEYS, origin
    )
    return keep(joined_df, [*lines.columns, *new_cols])
