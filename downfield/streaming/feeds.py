"""Streaming ingestion of box scores, corrections, injury reports and expected production.

Results are independent of arrival order, micro-batch size and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from downfield.columns import LINE_KEYS, PLAYER_WEEK_KEYS, POINTS
from downfield.functions.calendar import MICROS_PER_HOUR, micros_between
from downfield.functions.situation import injury_status
from downfield.operators.enrich import find_opportunity_metrics
from downfield.operators.feature_table import offensive_games
from downfield.operators.joins import semi_join, union_all
from downfield.operators.lines import filter_by_positions, score_stat_lines
from downfield.sources.box_score_table import BoxScoreTable
from downfield.sources.tables import Sources
from downfield.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    StreamRun,
    get_min_season,
)

ACCEPTED = "accepted"
MATCH_WINDOW_HOURS = 168


def stream_stats_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Append scored receiver games to a table and route invalid stat lines to a quarantine table.

    Returns the union of both, with an `outcome` of 'accepted', 'null_player' or 'unscorable'.
    """
    run = StreamRun(
        "stream_stats_ingest", Sources(spark, data_dir), options, ["player_stats"]
    )
    outcome = (
        when(col("player_id").isNull(), "null_player")
        .when(col(POINTS).isNull(), "unscorable")
        .otherwise(ACCEPTED)
    )
    games_df = offensive_games(run.feed("player_stats"))
    validated_df = games_df.select(*LINE_KEYS, outcome.alias("outcome"), POINTS)
    is_accepted = col("outcome") == ACCEPTED
    outputs = {
        ACCEPTED: validated_df.where(is_accepted),
        "quarantine": validated_df.where(~is_accepted),
    }
    run.run_queries(
        {
            name: df.writeStream.format("parquet").option("path", run.path(name))
            for name, df in outputs.items()
        }
    )
    return union_all(
        [
            spark.read.schema(validated_df.schema).parquet(run.path(name))
            for name in outputs
        ]
    )


def stream_corrections_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Apply incoming corrections to a persisted copy of the box scores.

    Returns each stat line's receiving stats and the ID of the correction currently applied to it.
    """
    sources = Sources(spark, data_dir)
    run = StreamRun(
        "stream_corrections_upsert",
        sources,
        options,
        ["stat_corrections"],
        static=["player_stats"],
    )
    table = BoxScoreTable(run.path("lines"), sources.player_stats(), options.tidy)
    run.for_each_batch(run.feed("stat_corrections"), table.apply)
    return table.lines().select(
        "stat_id",
        "correction_id",
        "player_id",
        "position",
        "season",
        "week",
        "team",
        "targets",
        "receptions",
        "receiving_yards",
        "receiving_tds",
        "published_at",
    )


def stream_injury_status(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Maintain the latest injury report and the report count per player and week.

    Redelivered reports are deduplicated, and reports with a null timestamp are treated as oldest.
    """
    run = StreamRun(
        "stream_injury_status", Sources(spark, data_dir), options, ["injuries"]
    )
    status_keys = ["gsis_id", "season", "week"]
    reports_df = (
        run.feed("injuries")
        .dropna(subset="gsis_id")
        .select(
            *status_keys,
            lit(1).cast("bigint").alias("report_count"),
            "report_id",
            injury_status().alias("injury_status"),
            "date_modified",
        )
    )
    report_keys = ["report_id", "season"]
    seen_table = run.table(
        "seen", reports_df.select(*report_keys).schema, report_keys, "season"
    )
    status_table = run.table("statuses", reports_df.schema, status_keys, "season")

    def process_batch(batch_df: DataFrame, version: int) -> None:
        min_season = get_min_season(batch_df)
        new_reports_df = batch_df.distinct().join(
            seen_table.read(version, min_season), report_keys, "left_anti"
        )
        existing_df = semi_join(
            status_table.read(version, min_season), batch_df, status_keys
        )
        latest_report = F.max(struct("date_modified", "report_id", "injury_status"))
        merged_df = (
            new_reports_df.unionByName(existing_df)
            .groupBy(*status_keys)
            .agg(
                F.sum("report_count").alias("report_count"),
                latest_report.alias("latest"),
            )
        )
        status_table.upsert(merged_df.select("*", "latest.*"), version)
        seen_table.upsert(batch_df.select(*report_keys).distinct(), version)

    run.for_each_batch(reports_df, process_batch)
    return status_table.read()


def stream_opportunity_join(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Left join receiver stat lines to expected production published within a week of them.

    Matches are persisted as soon as both sides have arrived. Stat lines that are still unmatched
    are returned with null metrics, without waiting for a watermark to expire them.
    """
    sources = Sources(spark, data_dir)
    run = StreamRun(
        "stream_opportunity_join", sources, options, ["player_stats", "ff_opportunity"]
    )
    published_at = col("published_at")
    lines_df = score_stat_lines(filter_by_positions(run.feed("player_stats"))).select(
        *LINE_KEYS, POINTS, published_at.alias("line_time")
    )
    opportunity_df = run.feed("ff_opportunity")
    metric_cols = find_opportunity_metrics(opportunity_df)
    estimates_df = opportunity_df.dropna(subset="player_id").select(
        "opp_id", *PLAYER_WEEK_KEYS, *metric_cols, published_at.alias("estimate_time")
    )
    combined_df = lines_df.unionByName(estimates_df, allowMissingColumns=True)

    lines_table = run.table("lines", lines_df.schema, ["stat_id", "season"], "season")
    estimates_table = run.table(
        "estimates", estimates_df.schema, ["opp_id", "season"], "season"
    )
    pair_keys = ["stat_id", "opp_id"]
    pairs_table = run.table(
        "pairs",
        combined_df.select(*pair_keys, *PLAYER_WEEK_KEYS, POINTS, *metric_cols).schema,
        pair_keys,
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        new_lines_df = batch_df.dropna(subset="stat_id").select(*lines_df.columns)
        new_estimates_df = batch_df.dropna(subset="opp_id").select(
            *estimates_df.columns
        )
        lines_table.upsert(new_lines_df, version)
        estimates_table.upsert(new_estimates_df, version)

        min_season = get_min_season(batch_df)
        new_line_pairs_df = _join_lines_to_estimates(
            new_lines_df, estimates_table.read(since=min_season)
        )
        old_line_pairs_df = _join_lines_to_estimates(
            lines_table.read(before=version, since=min_season), new_estimates_df
        )
        pairs_table.upsert(new_line_pairs_df.unionByName(old_line_pairs_df), version)

    run.for_each_batch(combined_df, process_batch)
    unmatched_df = lines_table.read().join(
        pairs_table.read().select("stat_id").distinct(), "stat_id", "left_anti"
    )
    return pairs_table.read().unionByName(
        unmatched_df.drop("line_time"), allowMissingColumns=True
    )


def _join_lines_to_estimates(lines_df: DataFrame, estimates_df: DataFrame) -> DataFrame:
    gap_micros = F.abs(micros_between("line_time", "estimate_time"))
    joined_df = lines_df.join(estimates_df, list(PLAYER_WEEK_KEYS))
    return joined_df.where(gap_micros <= MATCH_WINDOW_HOURS * MICROS_PER_HOUR)
