"""Additional features that join to the training table on `stat_id`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, min_by, unix_micros

from downfield.columns import LABEL, LINE_KEYS, POINTS, keep, existing_columns
from downfield.functions.history import LONG_SPAN, SPANS
from downfield.functions.numeric import all_finite
from downfield.models.ridge import compare_feature_sets
from downfield.operators import form, pregame
from downfield.operators.enrich import add_game_context
from downfield.operators.feature_table import (
    CONTEXT_FEATURES,
    USAGE_FEATURES,
    offensive_games,
    add_history_features,
)
from downfield.operators.joins import prepare_for_skew_join
from downfield.operators.model_rows import add_split, to_model_rows
from downfield.operators.point_in_time import (
    LOOKUP_KEYS,
    get_recent_games_as_of,
    build_line_versions,
)
from downfield.plans.recipes import TRAINING_CONFIG, FeatureConfig
from downfield.runtime import files
from downfield.runtime.workspace import resolve_job_dir, materialize
from downfield.sources.tables import Sources

FEATURE_FAMILIES = {
    "team": pregame.TEAM_FEATURES,
    "defense": pregame.DEFENSE_FEATURES,
    "upcoming": pregame.UPCOMING_FEATURES,
    "volatility": form.VOLATILITY_FEATURES,
    "trends": form.TREND_FEATURES,
    "injury": ("is_questionable",),
}

_NEXT_GAME_CONFIG = FeatureConfig(from_next_game=pregame.NEXT_GAME_COLUMNS)
_NEXT_KICKOFF_COLUMNS = ("next_season", "next_week", "next_kickoff_at")
_CAREER_FEATURES = (
    *(name for name in USAGE_FEATURES if name not in CONTEXT_FEATURES),
    *form.VOLATILITY_FEATURES,
    *form.TREND_FEATURES,
)


def player_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each receiver's scoring volatility over a five-game window and career to date."""
    careers = TRAINING_CONFIG.careers(Sources(spark, data_dir))
    return form.add_volatility(careers).rows(*LINE_KEYS, *form.VOLATILITY_FEATURES)


def usage_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trends in each receiver's targets and target share."""
    careers = TRAINING_CONFIG.careers(Sources(spark, data_dir))
    return form.add_usage_trends(careers).rows(*LINE_KEYS, *form.TREND_FEATURES)


def smoothed_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted moving averages of points over each player's full career."""
    smoothed_df = form.exponentially_smoothed_points(
        TRAINING_CONFIG.careers(Sources(spark, data_dir)), SPANS
    )
    return smoothed_df.select(*LINE_KEYS, *(f"points_smooth_{span}" for span in SPANS))


def team_offense_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the passing volume and production of a receiver's team over its previous five weeks."""
    sources = Sources(spark, data_dir)
    games_df = pregame.add_team_offense(
        TRAINING_CONFIG.careers(sources).rows(), sources.player_stats()
    )
    return games_df.select(*LINE_KEYS, "team", "team_games", *pregame.TEAM_FEATURES)


def opponent_defense_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute what the next opponent allowed to wide receivers in its five weeks before that game."""
    sources = Sources(spark, data_dir)
    games_df = _NEXT_GAME_CONFIG.careers(sources).rows()
    return pregame.add_opponent_defense(games_df, sources.player_stats()).select(
        *LINE_KEYS,
        col("next_opponent_team").alias("next_opponent"),
        "defense_games",
        *pregame.DEFENSE_FEATURES,
    )


def upcoming_game_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return venue, betting lines and rest days for the predicted game, not the row's own game."""
    sources = Sources(spark, data_dir)
    games_df = _NEXT_GAME_CONFIG.careers(sources).rows()
    return pregame.add_upcoming_game(games_df, sources.schedules()).select(
        *LINE_KEYS,
        "next_season",
        "next_week",
        "next_game_id",
        *pregame.UPCOMING_FEATURES,
    )


def injury_filtered_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join training rows to the latest injury report filed before the predicted game's kickoff.

    Rows whose receiver was listed as out or doubtful for that game are dropped.
    """
    sources = Sources(spark, data_dir)
    likely_to_play_df = pregame.keep_likely_to_play(
        _load_games_with_next_kickoff(sources), sources.injuries()
    )
    return likely_to_play_df.select(*LINE_KEYS, "report_id", "injury_status", LABEL)


def point_in_time_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each receiver's last five games using data published as of the next kickoff.

    The feature table uses the current version of each stat line, including late-arriving rows and
    later corrections that a live model would not have seen. Rows with no kickoff time match no games.
    """
    sources = Sources(spark, data_dir)
    cutoff = unix_micros("next_kickoff_at")
    games_df = materialize(
        _load_games_with_next_kickoff(sources).withColumn("cutoff", cutoff)
    )
    versions_df = offensive_games(
        build_line_versions(sources.player_stats(), sources.corrections())
    )
    agg_exprs = {
        "known_games": count("*"),
        "last_stat_id": min_by("stat_id", "rank"),
        "last_points": min_by(POINTS, "rank"),
        f"points_mean_{LONG_SPAN}": avg(POINTS),
        f"targets_mean_{LONG_SPAN}": avg("targets"),
    }
    grouped_games = get_recent_games_as_of(games_df, versions_df, LONG_SPAN).groupBy(
        *LOOKUP_KEYS
    )
    summary_df = grouped_games.agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return (
        games_df.join(prepare_for_skew_join(summary_df), list(LOOKUP_KEYS), "left")
        .select(*LINE_KEYS, col("next_kickoff_at").alias("cutoff_at"), *agg_exprs)
        .fillna(0, "known_games")
    )


def pregame_feature_model(
    spark: SparkSession, data_dir: str, *, output_path: str | None = None
) -> DataFrame:
    """Measure how much the extra feature families improve the ridge model, individually and combined.

    All families are computed in one pass over the careers. Incomplete rows and receivers who were
    ruled out are dropped. The remaining rows are written to `output_path` and used by every model.
    """
    sources = Sources(spark, data_dir)
    stats_df = sources.player_stats()
    schedules_df = sources.schedules()
    extra_features = [name for family in FEATURE_FAMILIES.values() for name in family]
    columns = [*LINE_KEYS, *USAGE_FEATURES, *extra_features, LABEL]
    is_questionable = col("injury_status").eqNullSafe("questionable").cast("byte")

    def add_lookup_features(df: DataFrame) -> DataFrame:
        enriched_df = (
            df.transform(add_game_context, schedules_df)
            .transform(pregame.add_upcoming_game, schedules_df)
            .transform(pregame.add_team_offense, stats_df)
            .transform(pregame.add_opponent_defense, stats_df)
            .transform(keep, [pregame.ROW_NUMBER_COL, *columns, *_NEXT_KICKOFF_COLUMNS])
        )
        # Spark pushes each predicate in this filter down to the lookup that supplies its column.
        complete_df = enriched_df.where(
            all_finite(
                existing_columns(enriched_df, [*CONTEXT_FEATURES, *extra_features])
            )
        )
        likely_to_play_df = pregame.keep_likely_to_play(complete_df, sources.injuries())
        return likely_to_play_df.withColumn("is_questionable", is_questionable)

    games_df = (
        add_history_features(
            form.add_usage_trends(
                form.add_volatility(_NEXT_GAME_CONFIG.careers(sources))
            )
        )
        .transform(add_split)
        .where(all_finite([*_CAREER_FEATURES, LABEL]))
        .transform(keep, [*pregame.LOOKUP_INPUT_COLUMNS, *_CAREER_FEATURES, LABEL])
        .transform(pregame.with_lookups, add_lookup_features)
    )
    job_dir = resolve_job_dir(spark, "pregame_feature_model", data_dir, output_path)
    model_df = files.write_table(to_model_rows(games_df.select(*columns)), job_dir)
    extras_by_set = {"base": (), **FEATURE_FAMILIES, "all": extra_features}
    return compare_feature_sets(
        model_df,
        {name: [*USAGE_FEATURES, *extras_by_set[name]] for name in extras_by_set},
    )


def _load_games_with_next_kickoff(sources: Sources) -> DataFrame:
    games_df = _NEXT_GAME_CONFIG.careers(sources).rows()
    with_kickoff_df = pregame.add_next_game_schedule(
        games_df, sources.schedules(), "kickoff_at"
    )
    return with_kickoff_df.select(*LINE_KEYS, LABEL, *_NEXT_KICKOFF_COLUMNS)
