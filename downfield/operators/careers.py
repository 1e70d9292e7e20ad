"""Window operations over careers: each player's games in chronological order, across seasons.

Games are ordered by season, week and stat line ID. Duplicate stat lines count as separate games,
and lines with a null player ID are grouped into a single career.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from downfield.columns import (
    LABEL,
    LINE_ID_ALIASES,
    PLAYER_KEY_CANDIDATES,
    POINTS,
    ROW_ID_COLUMNS,
    find_column,
    existing_columns,
    require_columns,
    resolve_column,
)
from downfield.functions import history
from downfield.functions.calendar import is_before, is_regular_season
from downfield.operators.joins import null_safe_join, prepare_for_skew_join
from downfield.operators.ranking import last_per_key, top_n_per_key
from downfield.operators.sequences import Sequences, sequences

DEFAULT_MIN_GAMES = 4


def resolve_player_column(games: DataFrame) -> str:
    """Return the player key column: an ID if available, otherwise the player name."""
    return resolve_column(games, PLAYER_KEY_CANDIDATES, "Following a player's games")


def game_order_columns(games: DataFrame) -> list[str]:
    """Return the columns that sort a player's games chronologically."""
    require_columns(games, ["season", "week"], "Putting games in order")
    return ["season", "week", *existing_columns(games, ROW_ID_COLUMNS)]


def careers(
    games: DataFrame,
    reach: int,
    *,
    per: Sequence[str] = (),
    counting: Column | None = None
) -> Sequences:
    """Partition and sort games by player, for windows spanning up to `reach` games back or ahead.

    `per` lists additional partition columns, such as position. An oversized career is only split
    mid-season, with `reach` games matching `counting` on each side of the split point.
    """
    return sequences(
        games,
        [resolve_player_column(games), *per],
        game_order_columns(games),
        reach=reach,
        counting=counting,
        cut_inside="season",
        break_ties=find_column(games, LINE_ID_ALIASES) is None,
    )


def add_label(games: DataFrame) -> DataFrame:
    """Add the player's next-game points as the label, which is null for their last game."""
    require_columns(games, [POINTS], "Labelling games")
    career_seqs = careers(games, reach=1)
    return career_seqs.with_columns(history.label_column(career_seqs.window())).rows()


def add_lags(games: DataFrame) -> DataFrame:
    """Add previous-game points and usage for the stat columns present in `games`."""
    career_seqs = careers(games, reach=1)
    return career_seqs.with_columns(
        history.lag_columns(games.columns, career_seqs.window())
    ).rows()


def add_rolling_means(games: DataFrame) -> DataFrame:
    """Add rolling means and momentum for the stat columns present in `games`."""
    career_seqs = careers(games, reach=history.LONG_SPAN)
    return career_seqs.with_columns(
        history.rolling_columns(games.columns, career_seqs.window())
    ).rows()


def drop_unlabelled(games: DataFrame) -> DataFrame:
    """Drop games with a null label, where the next game is missing or has null points."""
    return games.where(col(LABEL).isNotNull())


def season_game_counts(
    games: DataFrame, min_games: int = DEFAULT_MIN_GAMES
) -> DataFrame:
    """Count `games` per non-null player and season, keeping counts of at least `min_games`."""
    keys = [resolve_player_column(games), "season"]
    counts_df = games.dropna(subset=keys).groupBy(*keys).agg(count("*").alias("games"))
    return counts_df.where(col("games") >= min_games)


def filter_seasons_by_min_games(
    career_seqs: Sequences, min_games: int | None
) -> Sequences:
    """Keep player-seasons with non-null keys and at least `min_games` rows. No-op for 0 or None.

    Counting with a window instead of a join reuses the existing shuffle and sort. `career_seqs`
    needs a `reach` of at least `min_games`, so that a split season has enough rows in both slices.
    """
    if not min_games or min_games < 0:
        return career_seqs
    return (
        career_seqs.where(
            col(career_seqs.keys[0]).isNotNull() & col("season").isNotNull()
        )
        .with_columns({"_games": count("*").over(career_seqs.group("season"))})
        .where(col("_games") >= min_games)
        .without("_games")
    )


def regular_season_before(games: DataFrame, season: int, week: int) -> DataFrame:
    """Return games strictly before the given week, excluding playoffs if `season_type` exists."""
    prior_df = games.where(is_before(season, week))
    return (
        prior_df.where(is_regular_season())
        if "season_type" in games.columns
        else prior_df
    )


def latest_games(games: DataFrame) -> DataFrame:
    """Return the latest row for each player."""
    return last_n_games(games, 1).drop("rank")


def latest_games_as_of(
    games: DataFrame, weeks: Sequence[tuple[int, int]], columns: Sequence[str]
) -> DataFrame:
    """Return each player's latest row before each (`target_season`, `target_week`) in `weeks`.

    A row is valid from the first target week after it until a later row supersedes it. Rows are
    first deduplicated to the latest before each target, so the window holds at most one row per
    player and target.
    """
    player_col = resolve_player_column(games)
    order_cols = game_order_columns(games)
    target_weeks = sorted(set(weeks))
    valid_from = col("_first")
    target_index = col("_index")
    next_target_index = coalesce(
        *(when(is_before(*week), i) for i, week in enumerate(target_weeks))
    )
    indexed_df = games.where(is_before(*target_weeks[-1])).select(
        player_col, *order_cols, *columns, next_target_index.alias("_first")
    )
    valid_to = lead(valid_from, 1, len(target_weeks)).over(
        Window.partitionBy(player_col).orderBy(valid_from)
    )
    return (
        last_per_key(indexed_df, [player_col, "_first"], order_cols)
        .withColumn("_indexes", sequence(valid_from, valid_to - 1))
        .withColumn("_index", explode("_indexes"))
        .select(
            lit([season for season, _ in target_weeks])[target_index].alias(
                "target_season"
            ),
            lit([week for _, week in target_weeks])[target_index].alias("target_week"),
            player_col,
            *order_cols,
            *columns,
        )
    )


def last_n_games(games: DataFrame, n: int) -> DataFrame:
    """Return each player's latest `n` rows, with `rank` 1 for the most recent."""
    newest_first = [desc(name) for name in game_order_columns(games)]
    return top_n_per_key(games, [resolve_player_column(games)], newest_first, n)


def career_tails(games: DataFrame, n: int, counting: Column) -> DataFrame:
    """Return the shortest suffix of each career that contains `n` games matching `counting`.

    This is the only per-player state an incremental job needs. Shorter careers are kept in full.
    """
    player_col = resolve_player_column(games)
    order_cols = game_order_columns(games)
    cutoffs_df = (
        last_n_games(games.where(counting).select(player_col, *order_cols), n)
        .where(col("rank") == n)
        .select(player_col, struct(*order_cols).alias("_start"))
    )
    cutoff = col("_start")
    joined_df = null_safe_join(
        games, prepare_for_skew_join(cutoffs_df), [player_col], "left"
    )
    return joined_df.where(cutoff.isNull() | (struct(*order_cols) >= cutoff)).drop(
        "_start"
    )
