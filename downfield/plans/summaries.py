"""Descriptive reports on receivers, computed directly from the box scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count,
    percentile_approx,
    stddev_samp,
    zeroifnull,
)

from downfield.columns import PLAYER_WEEK_KEYS, POINTS
from downfield.functions import situation
from downfield.functions.numeric import all_finite
from downfield.functions.scoring import to_tenths
from downfield.models.clusters import add_clusters
from downfield.models.ratings import adjusted_ratings
from downfield.operators.careers import DEFAULT_MIN_GAMES
from downfield.operators.enrich import add_game_context
from downfield.operators.lines import (
    filter_by_positions,
    score_stat_lines,
    get_scored_receiver_lines,
)
from downfield.operators.ranking import last_per_key, top_k, top_n_per_key
from downfield.operators.teams import build_depth_chart
from downfield.runtime.workspace import materialize
from downfield.sources.tables import Sources

SCORE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Maps each per-game receiver usage feature to the stat column it averages.
USAGE_PROFILE = {
    "mean_targets": "targets",
    "mean_air_yards": "receiving_air_yards",
    "mean_after_catch": "receiving_yards_after_catch",
    "mean_carries": "carries",
}

_LEADER_COLUMNS = ("stat_id", "player_id", "player_display_name", "team", POINTS)
_QUANTILE_ACCURACY = 2_000
_DISTINCT_COUNT_ERROR = 0.01


def _load_weekly_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scored stat line per receiver and week, dropping null player IDs."""
    scored_df = get_scored_receiver_lines(Sources(spark, data_dir).player_stats())
    valid_df = scored_df.dropna(subset="player_id").select(
        "season", "week", *_LEADER_COLUMNS
    )
    return last_per_key(valid_df, PLAYER_WEEK_KEYS, ["stat_id"])


def weekly_leaders(spark: SparkSession, data_dir: str, *, top: int = 25) -> DataFrame:
    """Return each week's top-scoring receiver games, using the latest stat line per player."""
    order_by = [to_tenths(POINTS).desc(), "stat_id"]
    leaders_df = top_n_per_key(
        _load_weekly_games(spark, data_dir), ["season", "week"], order_by, top
    )
    return leaders_df.select("season", "week", "rank", *_LEADER_COLUMNS)


def all_time_leaders(spark: SparkSession, data_dir: str, *, top: int = 25) -> DataFrame:
    """Return the top-scoring receiver games across all seasons."""
    games_df = _load_weekly_games(spark, data_dir).withColumn(
        "tenths", to_tenths(POINTS)
    )
    return top_k(games_df, "tenths", top, tie_break="stat_id").drop("tenths")


def target_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by targets within each team and season, and measure target concentration."""
    return build_depth_chart(Sources(spark, data_dir).player_stats())


def points_over_expected(
    spark: SparkSession, data_dir: str, *, min_games: int = DEFAULT_MIN_GAMES
) -> DataFrame:
    """Compare each receiver's season points with the points expected from their targets.

    Uses the latest estimate per player and week. A large surplus is mostly luck and unlikely to
    repeat.
    """
    sources = Sources(spark, data_dir)
    expected_col = "rec_fantasy_points_exp"
    estimates_df = sources.opportunity().dropna(subset="player_id")
    latest_estimates_df = last_per_key(
        estimates_df.select("opp_id", *PLAYER_WEEK_KEYS, expected_col),
        PLAYER_WEEK_KEYS,
        ["opp_id"],
    )
    surplus_per_game = (col("actual_points") - col("expected_points")) / col("games")
    return (
        get_scored_receiver_lines(sources.player_stats())
        .join(
            latest_estimates_df.where(all_finite([expected_col])),
            list(PLAYER_WEEK_KEYS),
        )
        .groupBy("player_id", "season")
        .agg(
            count("*").alias("games"),
            F.sum(POINTS).alias("actual_points"),
            F.sum(expected_col).alias("expected_points"),
        )
        .where(col("games") >= min_games)
        .withColumn("surplus_per_game", surplus_per_game)
    )


def situational_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate receiver scoring by venue, roof type and wind, with subtotals labelled 'all'."""
    sources = Sources(spark, data_dir)
    dimensions = {
        "venue": situation.venue(),
        "roof_kind": situation.roof_type(),
        "wind_band": situation.wind_band(),
    }
    return (
        add_game_context(
            get_scored_receiver_lines(sources.player_stats()), sources.schedules()
        )
        .withColumns(dimensions)
        .cube(*dimensions)
        .agg(
            count("*").alias("games"),
            avg(POINTS).alias("mean_points"),
            stddev_samp(POINTS).alias("sd_points"),
        )
        .fillna("all", subset=list(dimensions))
    )


def points_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate game score quantiles per position, by season and overall (null season).

    Each quantile is an observed score with a rank error of at most 0.05% of the group size.
    """
    scored_df = score_stat_lines(Sources(spark, data_dir).player_stats()).dropna(
        subset=["position", POINTS]
    )
    quantiles = percentile_approx(
        POINTS, list(SCORE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return scored_df.groupingSets(
        [["position", "season"], ["position"]], "position", "season"
    ).agg(
        count("*").alias("games"),
        *(quantiles[i].alias(name) for i, name in enumerate(SCORE_QUANTILES)),
    )


def targeted_receivers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct targeted receivers per week, per season (null week) and overall."""
    return (
        filter_by_positions(Sources(spark, data_dir).player_stats())
        .where(col("player_id").isNotNull() & (col("targets") > 0))
        .rollup("season", "week")
        .agg(
            count("*").alias("line_count"),
            approx_count_distinct("player_id", _DISTINCT_COUNT_ERROR).alias(
                "receivers"
            ),
        )
    )


def usage_archetypes(
    spark: SparkSession,
    data_dir: str,
    *,
    archetypes: int = 5,
    min_games: int = DEFAULT_MIN_GAMES,
) -> DataFrame:
    """Cluster receiver seasons by usage, numbering the clusters by ascending targets per game."""
    profiles_df = (
        filter_by_positions(Sources(spark, data_dir).player_stats())
        .dropna(subset="player_id")
        .groupBy("player_id", "season")
        .agg(
            count("*").alias("games"),
            *(
                zeroifnull(avg(stat)).alias(name)
                for name, stat in USAGE_PROFILE.items()
            ),
        )
        .where(col("games") >= min_games)
        .drop("games")
    )
    return add_clusters(
        materialize(profiles_df), list(USAGE_PROFILE), archetypes, "archetype"
    )


def opponent_adjusted_ratings(
    spark: SparkSession, data_dir: str, *, penalty: float = 10.0
) -> DataFrame:
    """Compute opponent-adjusted points per game scored by receivers and allowed by defenses.

    `penalty` is the regularization strength; it acts like adding that many average games to each
    receiver's and defense's season.
    """
    scored_df = get_scored_receiver_lines(Sources(spark, data_dir).player_stats())
    return adjusted_ratings(scored_df, penalty)
