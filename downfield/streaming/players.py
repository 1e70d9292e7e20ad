"""Streaming jobs that incrementally update receivers' labels, recent form and projections.

Games are ordered by when they were played rather than when they arrived, so results are
independent of arrival order, micro-batch size and restarts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    count,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)
from pyspark.sql.types import StructType

from downfield.columns import LABEL, LINE_KEYS, POINTS
from downfield.functions import history
from downfield.functions.calendar import is_regular_season
from downfield.functions.history import LAGGED_STATS, LONG_SPAN, SPANS
from downfield.models.ridge import Ridge, tune_ridge
from downfield.models.scoring import add_predictions
from downfield.models.store import load_model, save_model
from downfield.operators.careers import (
    career_tails,
    careers,
    last_n_games,
    latest_games,
)
from downfield.operators.enrich import add_game_context
from downfield.operators.feature_table import offensive_games, add_history_features
from downfield.operators.joins import semi_join, prepare_for_skew_join, union_all
from downfield.plans.recipes import StudyConfig
from downfield.runtime import files
from downfield.runtime.literals import create_empty_df
from downfield.sources.tables import Sources
from downfield.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    StreamRun,
    computed_once,
    get_min_season,
)

_PLAYER_KEY = ["player_id"]
_ORDER_COLUMNS = ("season", "week", "stat_id")

_LINKED_GAME_SCHEMA = f"""
    stat_id bigint, player_id string, season int, week int, {POINTS} double,
    next_season int, next_week int, next_stat_id bigint, {LABEL} double
"""
_RECENT_GAMES_SCHEMA = f"""
    player_id string, games bigint,
    recent array<struct<season int, week int, stat_id bigint, {POINTS} double, targets bigint>>
"""
_PROJECTION_SCHEMA = (
    "player_id string, stat_id bigint, season int, week int, prediction double"
)


def _read_receiver_games(run: StreamRun, *columns: str) -> DataFrame:
    games_df = offensive_games(run.feed("player_stats")).dropna(subset="player_id")
    return games_df.select(*LINE_KEYS, *columns)


def stream_next_game_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Label each game when the player's next game arrives, and update labels for late data.

    Each stored game references the next one. A batch recomputes only games whose next game is
    unknown or later than the player's earliest new game, which is usually just the latest game.
    """
    run = StreamRun(
        "stream_next_game_labels", Sources(spark, data_dir), options, ["player_stats"]
    )
    keys = ["stat_id", "next_season"]
    table = run.table(
        "games", StructType.fromDDL(_LINKED_GAME_SCHEMA), keys, "next_season"
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        earliest_df = batch_df.groupBy(*_PLAYER_KEY).agg(
            F.min(struct(*_ORDER_COLUMNS)).alias("earliest")
        )
        next_game = struct(
            *(col(history.of_next_game(name)).alias(name) for name in _ORDER_COLUMNS)
        )
        is_last_game = col("next_stat_id").isNull()
        affected_df = (
            table.read(before=version, since=get_min_season(batch_df))
            .join(prepare_for_skew_join(earliest_df), _PLAYER_KEY)
            .where(is_last_game | (next_game > col("earliest")))
        )
        player_careers = careers(
            affected_df.select(*batch_df.columns).unionByName(batch_df), reach=1
        )
        career_window = player_careers.window()
        next_game_cols = history.label_column(
            career_window
        ) | history.next_game_columns(_ORDER_COLUMNS, career_window)
        table.replace(
            affected_df, player_careers.with_columns(next_game_cols).rows(), version
        )

    run.for_each_batch(_read_receiver_games(run, POINTS), process_batch)
    return (
        table.read()
        .dropna(subset=LABEL)
        .select(*LINE_KEYS, POINTS, "next_stat_id", LABEL)
    )


def stream_player_form(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain each receiver's game count, latest game, and three- and five-game rolling means.

    Per-player state is limited to the game count and the last five games.
    """
    run = StreamRun(
        "stream_player_form", Sources(spark, data_dir), options, ["player_stats"]
    )
    empty_state_df = create_empty_df(spark, _RECENT_GAMES_SCHEMA)
    table = run.table("form", _add_form_features(empty_state_df).schema, _PLAYER_KEY)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        game_array = array(struct(*_ORDER_COLUMNS, POINTS, "targets"))
        partial_state_dfs = [
            semi_join(table.read(before=version), batch_df, _PLAYER_KEY),
            batch_df.groupBy(*_PLAYER_KEY).agg(
                count("*").alias("games"), array().alias("recent")
            ),
            last_n_games(batch_df, LONG_SPAN).withColumns(
                {"games": lit(0), "recent": game_array}
            ),
        ]
        games_desc = sort_array(flatten(collect_list("recent")), asc=False)
        merged_df = (
            union_all([df.select(*empty_state_df.columns) for df in partial_state_dfs])
            .groupBy(*_PLAYER_KEY)
            .agg(
                F.sum("games").alias("games"),
                F.slice(games_desc, 1, LONG_SPAN).alias("recent"),
            )
        )
        table.upsert(_add_form_features(merged_df), version)

    run.for_each_batch(_read_receiver_games(run, POINTS, "targets"), process_batch)
    return table.read().drop("recent")


def _add_form_features(players: DataFrame) -> DataFrame:
    """Add last-game and rolling mean features from the `recent` array, sorted newest first."""

    def rolling_mean(stat: str, span: int) -> Column:
        non_null_values = array_compact(F.slice(col("recent")[stat], 1, span))
        total = aggregate(non_null_values, lit(0.0), lambda acc, x: acc + x)
        return try_divide(total, size(non_null_values))

    last_game = col("recent")[0]
    mean_cols = {
        f"{name}_mean_{span}": rolling_mean(stat, span)
        for name, stat in {"points": POINTS, "targets": "targets"}.items()
        for span in SPANS
    }
    return players.withColumns(
        {
            "last_season": last_game["season"],
            "last_week": last_game["week"],
            "last_points": last_game[POINTS],
        }
        | mean_cols
    )


def stream_projections(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain each receiver's next-game projection, based on their latest regular-season game.

    The stream scores with the usage-only ridge model at `model_path` and never retrains it. If no
    path is given, the first run trains a model and saves it alongside the job's tables. If a
    player's latest game is missing a feature, the projection is deleted until a complete game
    arrives.
    """
    sources = Sources(spark, data_dir)
    provided_model = model_path and load_model(spark, Ridge, model_path)
    run = StreamRun(
        "stream_projections",
        sources,
        options,
        ["player_stats"],
        ["schedules"],
        provided_model,
    )
    model = provided_model or load_model(spark, Ridge, _ensure_run_model(run))
    games_df = _read_receiver_games(
        run, "season_type", "game_id", "team", *LAGGED_STATS
    )
    history_table = run.table("career_tails", games_df.schema, ["stat_id"])
    projections_table = run.table(
        "projections", StructType.fromDDL(_PROJECTION_SCHEMA), _PLAYER_KEY
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        old_history_df = semi_join(
            history_table.read(before=version), batch_df, _PLAYER_KEY
        )
        stale_projections_df = semi_join(
            projections_table.read(before=version), batch_df, _PLAYER_KEY
        )
        new_history_df = career_tails(
            old_history_df.unionByName(batch_df), LONG_SPAN + 1, is_regular_season()
        )
        with computed_once(old_history_df), computed_once(new_history_df):
            history_table.replace(old_history_df, new_history_df, version)
            career_features = add_history_features(
                careers(new_history_df, LONG_SPAN)
            ).where(is_regular_season())
            latest_df = add_game_context(
                latest_games(career_features), sources.if_available("schedules")
            )
            projections_table.replace(
                stale_projections_df, add_predictions(latest_df, model), version
            )

    run.for_each_batch(games_df, process_batch)
    return projections_table.read()


def _ensure_run_model(run: StreamRun) -> str:
    path = run.path("model")
    if not files.has_success_marker(run.spark, path):
        training_rows = StudyConfig(with_opportunity=False).rows(
            run.spark, run.data_dir
        )
        save_model(run.spark, tune_ridge(training_rows), path)
    return path
