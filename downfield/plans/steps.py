"""Feature pipeline steps as standalone jobs, for inspecting each one's output on a full table."""

from pyspark.sql import DataFrame, SparkSession

from downfield.columns import (
    LABEL,
    LINE_KEYS,
    MOMENTUM,
    PLAYER_WEEK_KEYS,
    POINTS,
    keep,
    existing_columns,
)
from downfield.functions.history import LAG_FEATURES, ROLLING_FEATURES
from downfield.operators import careers, enrich, lines, model_rows
from downfield.operators.careers import DEFAULT_MIN_GAMES
from downfield.operators.feature_table import keep_model_columns
from downfield.plans.recipes import DEFAULT_STUDY, StudyConfig
from downfield.sources.tables import Sources


def _load_scored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.score_stat_lines(Sources(spark, data_dir).player_stats())


def _select_with_keys(df: DataFrame, *columns: str) -> DataFrame:
    return keep(df, [*LINE_KEYS, *columns])


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the scoring stat columns of the box scores to their short names."""
    return lines.normalize_stat_names(Sources(spark, data_dir).player_stats())


def fantasy_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stat line's points-per-reception (PPR) score and its three input stats."""
    return _select_with_keys(
        _load_scored_lines(spark, data_dir), *lines.STAT_COLUMN_RENAMES.values(), POINTS
    )


def filter_position(
    spark: SparkSession, data_dir: str, *, position: str = lines.RECEIVER
) -> DataFrame:
    """Keep the stat lines whose position exactly matches `position`."""
    return lines.filter_by_positions(
        Sources(spark, data_dir).player_stats(), [position]
    )


def select_receiver_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the receiver columns from all stat lines."""
    return lines.select_receiver_fields(Sources(spark, data_dir).player_stats())


def drop_return_only_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop return-only games and include the offense and return totals used by the filter."""
    filtered_df = lines.drop_return_only(Sources(spark, data_dir).player_stats())
    return lines.add_activity_totals(filtered_df).select(
        "stat_id",
        "player_id",
        "position",
        "season",
        "week",
        "offense_total",
        "return_total",
    )


def distinct_player_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct player and position pairs in the players table."""
    return enrich.registered_positions(Sources(spark, data_dir).players())


def join_player_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join archived stat lines to the players table, with one row per line and position."""
    sources = Sources(spark, data_dir)
    with_position_df = enrich.add_position(
        sources.table("archive_stats"), sources.players()
    )
    return with_position_df.select(
        "line_id", "gsis_id", "season", "week", "team", "position"
    )


def dedupe_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate games, keeping the first-listed teams, betting lines, venue and weather."""
    schedules_df = Sources(spark, data_dir).schedules()
    return enrich.deduplicate_schedules(
        schedules_df, *existing_columns(schedules_df, enrich.SCHEDULE_FIELDS)
    )


def join_schedule_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stat line with its game's venue, betting lines, weather, and home and dome flags.

    If no schedule is available, the stat lines are returned unchanged.
    """
    sources = Sources(spark, data_dir)
    stats_df = sources.player_stats()
    enriched_df = enrich.add_game_context(stats_df, sources.if_available("schedules"))
    added_columns = enriched_df.columns[len(stats_df.columns) :]
    if not added_columns:
        return stats_df
    return keep(enriched_df, ["stat_id", "game_id", "team", *added_columns])


def home_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stat lines from home games; the flag is null if the team or home team is unknown."""
    return join_schedule_context(spark, data_dir).select(
        "stat_id", "team", "home_team", "is_home"
    )


def dome_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stat lines from games known to have been played in a dome."""
    return join_schedule_context(spark, data_dir).select("stat_id", "roof", "is_dome")


def select_opportunity_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the keys and feature metrics from the expected-production source."""
    opportunity_df = Sources(spark, data_dir).opportunity()
    return keep(
        opportunity_df,
        ["opp_id", *PLAYER_WEEK_KEYS, *enrich.find_opportunity_metrics(opportunity_df)],
    )


def join_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join stat lines to all expected-production rows for the same player and week."""
    sources = Sources(spark, data_dir)
    return enrich.add_opportunity(
        _select_with_keys(sources.player_stats()),
        sources.if_available("ff_opportunity"),
    )


def count_games(
    spark: SparkSession, data_dir: str, *, min_games: int = DEFAULT_MIN_GAMES
) -> DataFrame:
    """Count stat lines per player-season, keeping those with at least `min_games`."""
    return careers.season_game_counts(
        Sources(spark, data_dir).player_stats(), min_games
    )


def filter_min_games(
    spark: SparkSession, data_dir: str, *, min_games: int = DEFAULT_MIN_GAMES
) -> DataFrame:
    """Keep the stat lines of player-seasons with at least `min_games` lines."""
    games_df = _select_with_keys(Sources(spark, data_dir).player_stats())
    return careers.filter_seasons_by_min_games(
        careers.careers(games_df, max(min_games, 0)), min_games
    ).rows()


def next_game_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stat line's points and its label: the player's points in the next game."""
    return _select_with_keys(
        careers.add_label(_load_scored_lines(spark, data_dir)), POINTS, LABEL
    )


def drop_unlabelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the stat lines whose player has a next game with known points."""
    return careers.drop_unlabelled(next_game_target(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points and usage from the player's previous game for each stat line."""
    return _select_with_keys(
        careers.add_lags(_load_scored_lines(spark, data_dir)), *LAG_FEATURES
    )


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling means over each player's previous three and five games, plus momentum."""
    rolling_df = careers.add_rolling_means(_load_scored_lines(spark, data_dir))
    return _select_with_keys(rolling_df, *ROLLING_FEATURES, MOMENTUM)


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stat line's momentum: the previous game minus the mean of the previous three."""
    return _select_with_keys(rolling_means(spark, data_dir), MOMENTUM)


def select_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project labelled stat lines to the feature table schema, plus targets and carries."""
    labelled_df = careers.add_label(_load_scored_lines(spark, data_dir))
    return keep_model_columns(labelled_df, extra_features=["targets", "carries"])


def select_feature_frame(
    spark: SparkSession, data_dir: str, *, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Select the IDs, numeric features and label from the feature table, keeping all rows."""
    return model_rows.select_ids_features_and_label(study.features(spark, data_dir))


def require_history(
    spark: SparkSession, data_dir: str, *, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Keep the feature rows that have all three-game rolling means."""
    return model_rows.filter_rows_with_history(study.features(spark, data_dir))


def complete_cases(
    spark: SparkSession, data_dir: str, *, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Keep the feature rows whose features and label are all finite."""
    return model_rows.filter_complete_rows(study.features(spark, data_dir))


def temporal_split(
    spark: SparkSession, data_dir: str, *, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Assign each stat line in the study's seasons to the train, validation or test split."""
    stats_df = study.sources(spark, data_dir).player_stats(study.build.seasons)
    return _select_with_keys(model_rows.add_split(stats_df, study.splits), "split")
