"""Streaming aggregations over the box score feed, by team and game and by publication date.

Results are independent of arrival order, micro-batch size and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, max_by, when, zeroifnull
from pyspark.sql.types import StructType

from downfield.functions.calendar import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
)
from downfield.operators.enrich import add_game_context, add_kickoff
from downfield.operators.joins import semi_join
from downfield.sources.tables import Sources
from downfield.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    StreamRun,
    get_min_season,
)

GAME_STATS = ("targets", "receptions", "receiving_yards", "receiving_tds")
LATE_AFTER_HOURS = 48

_LATENESS_SCHEMA = """
    publish_date date, line_count bigint, unknown_count bigint, late_count bigint,
    max_delay_seconds bigint
"""


def stream_game_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Maintain receiving totals per team and game, enriched with the game's betting total.

    The output table is the job's only state. It is partitioned by the stat lines' season, so each
    batch prunes earlier seasons. If a game's lines disagree on the season, the result sums across
    those seasons.
    """
    sources = Sources(spark, data_dir)
    run = StreamRun(
        "stream_game_totals", sources, options, ["player_stats"], static=["schedules"]
    )
    team_game_keys = ["game_id", "team"]
    context_cols = ["is_home", "total_line"]
    keys = [*team_game_keys, "season"]
    total_cols = ["line_count", *GAME_STATS]
    sum_exprs = [F.sum(zeroifnull(name)).alias(name) for name in total_cols]
    lines_df = run.feed("player_stats").dropna(subset=team_game_keys)
    lines_df = lines_df.select(
        *keys, lit(1).cast("bigint").alias("line_count"), *GAME_STATS
    )

    def enrich_with_schedule(games_df: DataFrame) -> DataFrame:
        joined_df = add_game_context(
            games_df, sources.schedules(), ("home_team", "total_line")
        )
        return joined_df.select(*keys, *context_cols, *total_cols)

    totals_table = run.table(
        "totals", enrich_with_schedule(lines_df).schema, keys, "season"
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        recent_df = totals_table.read(before=version, since=get_min_season(batch_df))
        existing_df = semi_join(
            recent_df.select(*batch_df.columns), batch_df, team_game_keys
        )
        updated_df = batch_df.unionByName(existing_df).groupBy(*keys).agg(*sum_exprs)
        totals_table.upsert(enrich_with_schedule(updated_df), version)

    run.for_each_batch(lines_df, process_batch)
    latest_context_exprs = (max_by(name, "season").alias(name) for name in context_cols)
    return (
        totals_table.read()
        .groupBy(*team_game_keys)
        .agg(*latest_context_exprs, *sum_exprs)
    )


def stream_feed_lateness(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Track the delay from kickoff to box score publication, per UTC publication date.

    Use it to decide when a week's data is complete enough to snapshot.
    """
    sources = Sources(spark, data_dir)
    run = StreamRun(
        "stream_feed_lateness", sources, options, ["player_stats"], static=["schedules"]
    )
    daily_table = run.table(
        "days", StructType.fromDDL(_LATENESS_SCHEMA), ["publish_date"]
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        delay_micros = micros_between("kickoff_at", "published_at")
        count_conditions = {
            "line_count": lit(True),
            "unknown_count": delay_micros.isNull(),
            "late_count": delay_micros > LATE_AFTER_HOURS * MICROS_PER_HOUR,
        }
        arrivals_df = add_kickoff(batch_df, sources.schedules()).select(
            utc_date("published_at").alias("publish_date"),
            *(
                when(condition, 1).otherwise(0).alias(name)
                for name, condition in count_conditions.items()
            ),
            floor(delay_micros / MICROS_PER_SECOND).alias("max_delay_seconds"),
        )
        existing_df = daily_table.read(before=version)
        merged_df = (
            arrivals_df.unionByName(existing_df)
            .groupBy("publish_date")
            .agg(
                *(F.sum(name).alias(name) for name in count_conditions),
                F.max("max_delay_seconds").alias("max_delay_seconds"),
            )
        )
        daily_table.replace(existing_df, merged_df, version)

    run.for_each_batch(
        run.feed("player_stats").select("game_id", "published_at"), process_batch
    )
    return daily_table.read()
