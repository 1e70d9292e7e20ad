"""Build the labelled feature table from box-score stat lines.

The order of the steps affects the result. Labels come from the player's next game even if that
game is filtered out later, whereas history features use only the games that remain.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from downfield.columns import (
    LABEL,
    MOMENTUM,
    PLAYER_ID_ALIASES,
    POINTS,
    ROW_ID_COLUMNS,
    keep,
    require_columns,
    resolve_column,
)
from downfield.functions import history
from downfield.functions.scoring import POINT_VALUES
from downfield.operators.careers import (
    careers,
    filter_seasons_by_min_games,
    resolve_player_column,
)
from downfield.operators.enrich import add_game_context, add_opportunity, add_position
from downfield.operators.lines import (
    RECEIVER,
    drop_return_only,
    filter_by_positions,
    score_stat_lines,
)
from downfield.operators.sequences import NoSplitPointError, Sequences
from downfield.runtime.workspace import materialize

# Metadata columns that describe the player and game of each feature row.
DESCRIPTIVE_COLUMNS = (
    "player_name",
    "player_display_name",
    "season",
    "week",
    "season_type",
    "team",
    "opponent_team",
    "home_away",
)

# Features derived from the schedule.
CONTEXT_FEATURES = ("is_home", "is_dome", "spread_line", "total_line", "temp", "wind")

_POINTS_LAG, *_USAGE_LAGS = history.LAG_FEATURES
USAGE_FEATURES = (
    *CONTEXT_FEATURES,
    POINTS,
    _POINTS_LAG,
    MOMENTUM,
    *_USAGE_LAGS,
    *history.ROLLING_FEATURES,
)


def offensive_games(
    lines: DataFrame,
    positions: Sequence[str] = (RECEIVER,),
    players: DataFrame | None = None,
) -> DataFrame:
    """Score stat lines and filter to the given positions, excluding return-only games.

    Positions are looked up in `players` if `lines` has no position column.
    """
    scored_df = score_stat_lines(lines)
    resolve_column(scored_df, PLAYER_ID_ALIASES, "Building features")
    require_columns(scored_df, ["season", "week", *POINT_VALUES], "Building features")
    return drop_return_only(
        filter_by_positions(add_position(scored_df, players), positions)
    )


def select_build_inputs(games: DataFrame) -> DataFrame:
    """Prune the output of `offensive_games` to the columns that downstream steps need."""
    metadata_cols = [
        *ROW_ID_COLUMNS,
        resolve_player_column(games),
        "position",
        *DESCRIPTIVE_COLUMNS,
    ]
    return keep(games, [*metadata_cols, "game_id", *history.LAGGED_STATS])


def build_labelled_careers(
    games: DataFrame,
    min_games: int | None = 0,
    *,
    keep_unlabelled: bool = False,
    per: Sequence[str] = (),
    from_next_game: Sequence[str] = (),
) -> Sequences:
    """Label and filter games for training, returning career sequences ready for rolling windows.

    Args:
        min_games: Drop player-seasons with fewer labelled games than this, and rows with a null
            player key. 0 or None disables the filter.
        keep_unlabelled: Keep games with a null label, such as each player's latest game.
        per: Partition columns to use in addition to the player key.
        from_next_game: Columns to copy, as `next_<name>`, from the game that supplies the label.
    """

    def apply_labels(career_seqs: Sequences) -> Sequences:
        window = career_seqs.window()
        label_cols = history.label_column(window) | history.next_game_columns(
            from_next_game, window
        )
        labelled_seqs = career_seqs.with_columns(label_cols)
        return (
            labelled_seqs
            if keep_unlabelled
            else labelled_seqs.where(col(LABEL).isNotNull())
        )

    reach = max(history.LONG_SPAN, min_games or 0)
    try:
        # Each game with non-null points labels the previous game. Counting only those towards
        # `reach` leaves enough rows around a split point after unlabelled rows are dropped.
        training_seqs = apply_labels(
            careers(games, reach, per=per, counting=col(POINTS).isNotNull())
        )
    except NoSplitPointError:
        # Labelling alone allows a split anywhere, so do it first at the cost of a second shuffle.
        training_seqs = careers(
            materialize(apply_labels(careers(games, 1, per=per)).rows()), reach, per=per
        )
    return filter_seasons_by_min_games(training_seqs, min_games)


def add_history_features(career_seqs: Sequences) -> DataFrame:
    """Return the games with lag, rolling mean and momentum features added."""
    input_cols = career_seqs.frame.columns
    window = career_seqs.window()
    feature_cols = history.lag_columns(input_cols, window) | history.rolling_columns(
        input_cols, window
    )
    return career_seqs.with_columns(feature_cols).rows()


def keep_model_columns(
    games: DataFrame,
    extra_features: Sequence[str] = (),
    leading_cols: Sequence[str] = (),
) -> DataFrame:
    """Select the ID, metadata, feature and label columns that exist, with the label last."""
    output_cols = [
        *leading_cols,
        *ROW_ID_COLUMNS,
        resolve_player_column(games),
        *DESCRIPTIVE_COLUMNS,
        *USAGE_FEATURES,
        *(name for name in extra_features if name != LABEL),
        LABEL,
    ]
    return keep(games, output_cols)


def build_feature_rows(
    games: DataFrame,
    schedules: DataFrame | None,
    opportunity: DataFrame | None = None,
    leading_cols: Sequence[str] = (),
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join game context and expected production onto games that already have history features."""
    context_df = add_game_context(games, schedules)
    enriched_df = add_opportunity(context_df, opportunity, origin)
    return keep_model_columns(
        enriched_df, enriched_df.columns[len(context_df.columns) :], leading_cols
    )
