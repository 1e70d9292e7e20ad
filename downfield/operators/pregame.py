"""Pregame features for the game being predicted: team, opponent, venue and injuries.

Input rows must include whichever of that game's `NEXT_GAME_COLUMNS` a step uses, as `next_<name>`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, monotonically_increasing_id, try_divide

from downfield.columns import LINE_KEYS, POINTS, keep
from downfield.functions.calendar import utc_date
from downfield.functions.history import of_next_game
from downfield.functions.situation import dome_flag, home_flag, injury_status
from downfield.operators.as_of import as_of_join
from downfield.operators.enrich import (
    SCHEDULE_FIELDS,
    add_kickoff,
    deduplicate_schedules,
)
from downfield.operators.lines import get_scored_receiver_lines
from downfield.operators.teams import compute_trailing_weekly_means
from downfield.runtime.workspace import materialize

NEXT_GAME_COLUMNS = ("season", "week", "game_id", "team", "opponent_team")

TEAM_FEATURES = ("team_targets", "team_rec_yds", "team_rec_tds", "team_pass_rate")
DEFENSE_FEATURES = ("points_allowed", "yards_allowed")
UPCOMING_FEATURES = (
    "next_is_home",
    "next_is_dome",
    "next_spread_line",
    "next_total_line",
    "rest_days",
)

UNLIKELY_TO_PLAY_STATUSES = ("out", "doubtful")

LOOKUP_INPUT_COLUMNS = (
    *LINE_KEYS,
    "game_id",
    "team",
    *map(of_next_game, NEXT_GAME_COLUMNS),
    *SCHEDULE_FIELDS,
)
ROW_NUMBER_COL = "_row"


def with_lookups(
    games: DataFrame, look_up: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a chain of lookups, which may add columns and drop rows, to a wide games table.

    Each lookup shuffles on a different key, so `look_up` receives only `LOOKUP_INPUT_COLUMNS` and
    `ROW_NUMBER_COL`, which it must preserve. The other columns are shuffled once, to rejoin them.
    """
    numbered_df = materialize(
        games.withColumn(ROW_NUMBER_COL, monotonically_increasing_id())
    )
    enriched_df = look_up(keep(numbered_df, [ROW_NUMBER_COL, *LOOKUP_INPUT_COLUMNS]))
    passthrough_df = numbered_df.drop(
        *(name for name in enriched_df.columns if name != ROW_NUMBER_COL)
    )
    return enriched_df.join(passthrough_df, ROW_NUMBER_COL).drop(ROW_NUMBER_COL)


def add_team_offense(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `TEAM_FEATURES` over up to five weeks before the row's week, counted in `team_games`."""
    stats = ["targets", "receiving_yards", "receiving_tds", "carries"]
    join_keys = ["team", "season", "week"]
    targets = col("targets")
    offense_df = compute_trailing_weekly_means(lines, "team", stats).select(
        *join_keys, "weeks", *stats[:3], try_divide(targets, targets + col("carries"))
    )
    features_df = offense_df.toDF(*join_keys, "team_games", *TEAM_FEATURES)
    return games.join(features_df, join_keys, "left").fillna(0, "team_games")


def add_opponent_defense(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the next opponent's `DEFENSE_FEATURES` over recent weeks, counted in `defense_games`."""
    defense_keys = ["opponent_team", "season", "week"]
    stats = [POINTS, "rec_yds"]
    join_keys = list(map(of_next_game, defense_keys))
    defense_df = compute_trailing_weekly_means(
        get_scored_receiver_lines(lines), "opponent_team", stats
    )
    features_df = defense_df.select(*defense_keys, "weeks", *stats).toDF(
        *join_keys, "defense_games", *DEFENSE_FEATURES
    )
    return games.join(features_df, join_keys, "left").fillna(0, "defense_games")


def add_next_game_schedule(
    games: DataFrame, schedules: DataFrame, *fields: str
) -> DataFrame:
    """Add fields from the next game's first schedule record, as `next_<field>`."""
    return games.join(
        _add_next_game_prefix(deduplicate_schedules(schedules, *fields)),
        "next_game_id",
        "left",
    )


def add_upcoming_game(games: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add `UPCOMING_FEATURES` and `next_kickoff_at`."""
    fields = ("kickoff_at", "home_team", "roof", "spread_line", "total_line")
    return add_next_game_schedule(
        add_kickoff(games, schedules), schedules, *fields
    ).withColumns(
        {
            "next_is_home": home_flag("next_team", "next_home_team"),
            "next_is_dome": dome_flag("next_roof"),
            "rest_days": datediff(utc_date("next_kickoff_at"), utc_date("kickoff_at")),
        }
    )


def keep_likely_to_play(games: DataFrame, injuries: DataFrame) -> DataFrame:
    """Join the latest injury report before `next_kickoff_at` and drop out or doubtful players."""
    reports_df = _add_next_game_prefix(injuries, ["season", "week"]).select(
        col("gsis_id").alias("player_id"),
        "next_season",
        "next_week",
        "date_modified",
        "report_id",
        injury_status().alias("injury_status"),
    )
    joined_df = as_of_join(
        materialize(games),
        reports_df,
        ["player_id", "next_season", "next_week"],
        row_time="next_kickoff_at",
        row_id="stat_id",
        event_time="date_modified",
        event_id="report_id",
    )
    status = col("injury_status")
    return joined_df.where(status.isNull() | ~status.isin(*UNLIKELY_TO_PLAY_STATUSES))


def _add_next_game_prefix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Rename the given columns (all by default) to `next_<name>`."""
    return df.withColumnsRenamed(
        {name: of_next_game(name) for name in columns or df.columns}
    )
