"""Jobs that project each receiver's next game from their latest regular-season game.

There is no recency limit, so long-inactive players can appear in the rankings. A player whose
latest row is missing a feature is excluded rather than projected from an older game. Jobs load the
ridge model or neural network from `model_path`, or tune a ridge model if no path is given.
"""

import warnings
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc

from downfield.columns import LABEL, PLAYER_WEEK_KEYS, POINTS
from downfield.functions.calendar import is_regular_season
from downfield.models.scoring import add_predictions
from downfield.operators.careers import (
    latest_games,
    latest_games_as_of,
    regular_season_before,
)
from downfield.operators.lines import score_stat_lines
from downfield.operators.model_rows import filter_rows_with_history, to_model_rows
from downfield.operators.ranking import last_per_key, top_k, top_n_per_key
from downfield.plans.evaluation import load_or_tune_model
from downfield.plans.recipes import DEFAULT_STUDY, FeatureConfig, StudyConfig
from downfield.runtime.workspace import materialize
from downfield.sources.tables import Sources

TARGET_SEASON, TARGET_WEEK = 2024, 6
BOARD_SIZE = 25
REGULAR_SEASON_WEEKS = 18


def filter_before_cutoff(
    spark: SparkSession,
    data_dir: str,
    *,
    study: StudyConfig = DEFAULT_STUDY,
    season: int = TARGET_SEASON,
    week: int = TARGET_WEEK,
) -> DataFrame:
    """Filter the modelling table to regular-season rows before the target week."""
    return regular_season_before(study.features(spark, data_dir), season, week)


def latest_row_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    study: StudyConfig = DEFAULT_STUDY,
    season: int = TARGET_SEASON,
    week: int = TARGET_WEEK,
) -> DataFrame:
    """Return each receiver's latest regular-season feature row before the target week.

    Rows without history features are dropped.
    """
    sources = study.sources(spark, data_dir)
    games = regular_season_before(study.build.games(sources), season, week)
    return filter_rows_with_history(
        _get_latest_features(study.build, sources, games)
    ).drop(LABEL)


def weekly_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    study: StudyConfig = DEFAULT_STUDY,
    season: int = TARGET_SEASON,
    week: int = TARGET_WEEK,
    top: int = BOARD_SIZE,
    model_path: str | None = None,
) -> DataFrame:
    """Return the top receivers for the target week, ranked by projected points descending."""
    if season > (last_season := max(study.build.seasons)):
        warnings.warn(
            f"The study ends with {last_season}, so the board for {season} uses no later game. "
            "Extend the study, or use current_projections",
            stacklevel=2,
        )
    features_df = study.features(spark, data_dir)
    if not model_path:
        features_df = materialize(features_df)
    model = load_or_tune_model(to_model_rows(features_df, study.splits), model_path)
    predictions_df = add_predictions(
        latest_games(regular_season_before(features_df, season, week)), model
    )
    display_cols = [
        "player_id",
        "player_display_name",
        "player_name",
        "team",
        "season",
        "week",
    ]
    rankings_df = top_k(
        predictions_df.select("stat_id", *display_cols, "prediction"),
        "prediction",
        top,
        "stat_id",
    )
    prediction_col = f"pred_next_week_ppr_{type(model).__name__.lower()}"
    return rankings_df.select(
        "rank", *display_cols, col("prediction").alias(prediction_col)
    )


def projection_boards(
    spark: SparkSession,
    data_dir: str,
    *,
    study: StudyConfig = DEFAULT_STUDY,
    top: int = BOARD_SIZE,
    model_path: str | None = None,
) -> DataFrame:
    """Backtest the rankings against actual points for each regular-season week in the test seasons."""
    sources = study.sources(spark, data_dir)
    seasons = study.test_seasons
    features_df = materialize(study.build.features(sources))
    model = load_or_tune_model(to_model_rows(features_df, study.splits), model_path)
    predictions_df = add_predictions(
        features_df.where(is_regular_season()), model, keep_incomplete=True
    )

    target_keys = ["target_season", "target_week"]
    weeks = [
        (season, week)
        for season in seasons
        for week in range(1, REGULAR_SEASON_WEEKS + 1)
    ]
    candidates_df = latest_games_as_of(predictions_df, weeks, ["prediction"]).dropna(
        subset="prediction"
    )
    rankings_df = materialize(
        top_n_per_key(candidates_df, target_keys, [desc("prediction"), "stat_id"], top)
    )

    # The rankings have at most `top` rows per week, so broadcast them to filter the stat lines.
    join_keys = ["player_id", *target_keys]
    stats_df = score_stat_lines(sources.player_stats(seasons)).select(
        *PLAYER_WEEK_KEYS, "stat_id", POINTS
    )
    actuals_df = stats_df.toDF(*join_keys, "line", "actual").join(
        broadcast(rankings_df), join_keys, "left_semi"
    )
    return rankings_df.join(
        last_per_key(actuals_df, join_keys, ["line"]), join_keys, "left"
    ).select(*target_keys, "rank", "player_id", "stat_id", "prediction", "actual")


def current_projections(
    spark: SparkSession,
    data_dir: str,
    *,
    study: StudyConfig = DEFAULT_STUDY,
    model_path: str | None = None,
) -> DataFrame:
    """Project each receiver's next game from their latest game, which has no label yet."""
    sources = study.sources(spark, data_dir)
    model = load_or_tune_model(study.rows(spark, data_dir), model_path)
    config = replace(study.build, seasons=None, keep_unlabelled=True)
    games = config.games(sources).where(
        col("player_id").isNotNull() & is_regular_season()
    )
    return add_predictions(_get_latest_features(config, sources, games), model).select(
        "player_id",
        "player_display_name",
        "team",
        "stat_id",
        "season",
        "week",
        "prediction",
    )


def _get_latest_features(
    config: FeatureConfig, sources: Sources, games: DataFrame
) -> DataFrame:
    """Return the feature row for each player's latest game in `games`.

    Only the latest game is joined. The joins can fan out when it matches several expected
    production rows, so the result is deduplicated again, keeping the last row.
    """
    return latest_games(config.features(sources, latest_games(games)))
