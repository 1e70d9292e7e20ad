"""Data quality audits for the raw tables and the features derived from them."""

from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    size,
    when,
)

from downfield.columns import LABEL, PLAYER_WEEK_KEYS
from downfield.functions.calendar import TRAIN, split_for_season
from downfield.functions.numeric import missing_flags
from downfield.models.moments import Moments, compute_grouped_moments, compute_moments
from downfield.models.scaling import Scaler
from downfield.operators import quality
from downfield.operators.careers import DEFAULT_MIN_GAMES
from downfield.operators.feature_table import build_labelled_careers, offensive_games
from downfield.operators.joins import union_all
from downfield.operators.lines import RECEIVER, is_active
from downfield.operators.model_rows import get_feature_names, filter_by_split
from downfield.plans.recipes import DEFAULT_STUDY, StudyConfig
from downfield.runtime import files
from downfield.runtime.literals import create_small_df
from downfield.runtime.session import map_in_parallel
from downfield.runtime.workspace import resolve_job_dir
from downfield.sources.tables import Sources

# Expected unique key for each lookup table, and its unique row ID column if it has one.
_SIDE_TABLE_KEYS = {
    "ff_opportunity": (PLAYER_WEEK_KEYS, "opp_id"),
    "schedules": (["game_id"], None),
    "players": (["gsis_id"], None),
}


def source_quality_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count validation failures per raw table and rule, and quarantine the failed rows.

    Failed rows are written, with the rule they violate, to a directory named after their table.
    """
    sources = Sources(spark, data_dir)
    job_dir = resolve_job_dir(spark, "source_quality_report", data_dir, output_dir)
    tables = {name: sources.table(name) for name in ["player_stats", *_SIDE_TABLE_KEYS]}

    def validate_table(name: str) -> DataFrame:
        df = tables[name]
        if name in _SIDE_TABLE_KEYS:
            rules = [quality.DUPLICATE_KEY_RULE]
            failed_df = quality.find_duplicate_rows(df, *_SIDE_TABLE_KEYS[name])
        else:
            rules = quality.list_box_score_rules()
            failed_df = quality.find_invalid_box_scores(
                df, tables["schedules"], tables["players"]
            )
        return (
            files.write_table(failed_df, files.join(job_dir, name))
            .agg(*(count_if(col("rule") == rule).alias(rule) for rule in rules))
            .unpivot([], rules, "rule", "failed_rows")
            .withColumns(
                {"source": lit(name), "checked_rows": lit(df.count()).cast("long")}
            )
        )

    counts_df = union_all(map_in_parallel(spark, validate_table, tables))
    return counts_df.select("source", "rule", "checked_rows", "failed_rows")


def dataset_shape(
    spark: SparkSession, data_dir: str, *, min_games: int = DEFAULT_MIN_GAMES
) -> DataFrame:
    """Count rows and distinct non-null player IDs after each training build stage, per season."""
    stats_df = Sources(spark, data_dir).player_stats()
    is_receiver = (
        col("position") == RECEIVER if "position" in stats_df.columns else lit(True)
    )
    filters = {
        "raw": lit(True),
        "position": is_receiver,
        "active": is_receiver & is_active(stats_df),
    }
    stages = [*filters, "labelled"]
    careers = build_labelled_careers(offensive_games(stats_df))
    stage_flags_df = stats_df.select(
        "season",
        "player_id",
        *(condition.alias(stage) for stage, condition in filters.items())
    ).unionByName(
        careers.rows("season", "player_id", lit(True).alias("labelled")),
        allowMissingColumns=True,
    )
    has_player_id = col("player_id").isNotNull()
    labelled_count = col("labelled")
    has_min_games = (
        has_player_id & (labelled_count >= min_games) if min_games > 0 else lit(True)
    )
    return (
        stage_flags_df.groupBy("season", "player_id")
        .agg(*(count_if(stage).alias(stage) for stage in stages))
        .withColumn("min_games", when(has_min_games, labelled_count).otherwise(0))
        .unpivot(["season", "player_id"], [*stages, "min_games"], "stage", "rows")
        .groupBy("stage", "season")
        .agg(
            F.sum("rows").alias("row_count"),
            count_if(has_player_id & (col("rows") > 0)).alias("player_count"),
        )
    )


def label_gap_audit(
    spark: SparkSession, data_dir: str, *, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Summarize the time gap between rows and their labels, and how often labels cross splits."""
    config = replace(study.build, from_next_game=["season", "week"])
    seasons_ahead = col("next_season") - col("season")
    weeks_ahead = col("next_week") - col("week")
    gap = (
        when(seasons_ahead > 1, "later_season")
        .when(seasons_ahead == 1, "next_season")
        .when(weeks_ahead > 1, "later_week")
        .when(weeks_ahead == 1, "next_week")
        .otherwise("same_week")
    )
    group_cols = {
        "split": split_for_season("season", study.splits),
        "label_split": split_for_season("next_season", study.splits),
        "gap": gap,
    }
    return (
        config.careers(study.sources(spark, data_dir))
        .rows()
        .withColumns(group_cols)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("row_count"), avg(LABEL).alias("mean_label"))
    )


def feature_missingness(
    spark: SparkSession, data_dir: str, *, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Count rows missing each feature, and rows missing only that feature, per season.

    Rows are aggregated by missing-value pattern first, so only the patterns are exploded by feature.
    """
    df = study.features(spark, data_dir)
    features = get_feature_names(df)
    count = col("count")
    is_missing = col("is_missing")
    has_one_missing = size(array_remove("gaps", False)) == 1
    return (
        df.groupBy("season", missing_flags(features).alias("gaps"))
        .count()
        .select(
            "*",
            explode(map_from_arrays(lit(features), "gaps")).alias(
                "feature", "is_missing"
            ),
        )
        .groupBy("season", "feature")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(is_missing, count).otherwise(0)).alias("missing_rows"),
            F.sum(when(is_missing & has_one_missing, count).otherwise(0)).alias(
                "sole_cause_rows"
            ),
        )
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, *, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and label on the train split.

    The correlation is null if either column is constant.
    """
    df = study.rows(spark, data_dir)
    columns = sorted([*get_feature_names(df), LABEL])
    train_moments = compute_moments(filter_by_split(df, TRAIN), columns)
    return create_small_df(
        spark,
        [
            (*pair, train_moments.correlation(*pair))
            for pair in combinations(columns, 2)
        ],
        "column_a string, column_b string, correlation double",
    )


def feature_drift(
    spark: SparkSession, data_dir: str, *, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Compute each feature's per-season mean and standard deviation, standardized on the train split."""
    df = study.rows(spark, data_dir)
    features = get_feature_names(df)
    season_moments = compute_grouped_moments(df, features, ["split", "season"])
    train_moments = [
        moments for (split, _), moments in season_moments.items() if split == TRAIN
    ]
    scaler = Scaler.fit(Moments.pooled(features, train_moments))
    drift_rows = [
        (season, feature, moments.count, shift, ratio)
        for (_, season), moments in season_moments.items()
        for feature, shift, ratio in zip(
            features,
            scaler.apply(moments.mean),
            moments.deviation / scaler.scale,
            strict=True,
        )
    ]
    return create_small_df(
        spark,
        drift_rows,
        "season int, feature string, row_count bigint, mean_shift double, spread_ratio double",
    )
