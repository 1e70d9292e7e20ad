"""Incremental jobs that update stored tables as corrections and new seasons arrive.

Each job stores its table in `table_dir`, or in a default directory. A rerun resumes any interrupted
run and writes only what has changed since. Use a new `table_dir` to rebuild from scratch.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from downfield.columns import LABEL, POINTS
from downfield.functions.history import LONG_SPAN
from downfield.operators.careers import career_tails
from downfield.operators.corrections import (
    affected_players,
    apply_corrections,
    diff_lines,
    restated_lines,
)
from downfield.operators.feature_table import select_build_inputs, offensive_games
from downfield.operators.joins import semi_join, union_all
from downfield.plans.recipes import TRAINING_CONFIG, FeatureConfig
from downfield.runtime import files
from downfield.runtime.session import map_in_parallel
from downfield.runtime.workspace import resolve_job_dir, materialize, create_scratch_dir
from downfield.sources.box_score_table import BoxScoreTable
from downfield.sources.intake import Intake, resumable_folder
from downfield.sources.keyed_table import KeyedTable
from downfield.sources.snapshots import get_or_create_snapshot
from downfield.sources.tables import Sources

_PLAYER_KEY = ["player_id"]


def merge_stat_corrections(
    spark: SparkSession, data_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Merge all corrections into a stored copy of the box scores and return its stat lines.

    A rerun reads only new files. If a source file was replaced, all stat lines are compared.
    """
    sources = Sources(spark, data_dir)
    job_dir = resolve_job_dir(spark, "merge_stat_corrections", data_dir, table_dir)
    intake = Intake(sources, job_dir, ["player_stats", "stat_corrections"])
    table = BoxScoreTable(job_dir, sources.player_stats())
    if table.is_new:
        table.apply(sources.corrections())
    elif intake.has_only_grown():
        if (new_corrections_df := intake.new_rows("stat_corrections")) is not None:
            table.apply(new_corrections_df)
        if (new_stats_df := intake.new_rows("player_stats")) is not None:
            table.add(new_stats_df)
    else:
        table.restate(sources.player_stats(), sources.corrections())
    intake.record()
    return table.lines().drop("correction_id")


def snapshot_drift(
    spark: SparkSession, data_dir: str, *, snapshot_dir: str | None = None
) -> DataFrame:
    """Return stat lines added, removed or changed in the corrected source, with old and new points.

    If `snapshot_dir` is set, the baseline is that snapshot and every row is compared. Otherwise
    the baseline is the raw box scores, where only rows that have a correction can differ.
    """
    sources = Sources(spark, data_dir)
    stats_df = sources.player_stats()
    corrections_df = sources.corrections()
    if snapshot_dir:
        snapshot_df = sources.frozen(snapshot_dir).player_stats()
        return diff_lines(snapshot_df, apply_corrections(stats_df, corrections_df))
    affected_stats_df = semi_join(stats_df, corrections_df, ["stat_id"])
    return diff_lines(affected_stats_df, restated_lines(corrections_df))


def rebuild_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how corrections change the training table, and that snapshots isolate a build from them.

    Run 'first' snapshots the raw source. After corrections are applied, run 'again' builds from
    those snapshots and run 'fresh' from new ones. Each run is aggregated per season.
    """
    original_snapshot_dir = create_scratch_dir(spark)
    fresh_snapshot_dir = create_scratch_dir(spark)
    raw_sources = Sources(spark, data_dir)
    corrected_sources = raw_sources.with_box_scores(
        apply_corrections(raw_sources.player_stats(), raw_sources.corrections())
    )

    def build_sequentially(runs: Mapping[str, Sources]) -> DataFrame:
        return union_all(
            [
                TRAINING_CONFIG.features(sources).withColumn("run", lit(run))
                for run, sources in runs.items()
            ]
        )

    runs_by_snapshot_dir = [
        {
            "first": raw_sources.frozen(original_snapshot_dir),
            "again": corrected_sources.frozen(original_snapshot_dir),
        },
        {"fresh": corrected_sources.frozen(fresh_snapshot_dir)},
    ]
    return (
        union_all(map_in_parallel(spark, build_sequentially, runs_by_snapshot_dir))
        .groupBy("run", "season")
        .agg(
            count("*").alias("row_count"),
            count_distinct("player_id").alias("player_count"),
            F.sum(LABEL).alias("label_sum"),
        )
    )


def refresh_training_dataset(
    spark: SparkSession, data_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Update a stored training table with corrections and new stat lines, and return its rows.

    A new or corrected stat line can change the previous game's label, later history features and
    whether its season has enough games, but only for that player. So only affected players are
    rebuilt, unless a source file was replaced or the schedule changed, which forces a full refresh.
    """
    sources = Sources(spark, data_dir)
    job_dir = resolve_job_dir(spark, "refresh_training_dataset", data_dir, table_dir)
    intake = Intake(sources, job_dir, ["player_stats", "stat_corrections", "schedules"])
    table = KeyedTable.open(
        spark, job_dir, ["stat_id"], lambda: TRAINING_CONFIG.features(sources)
    )

    stats_df = sources.player_stats()
    corrections_df = sources.corrections()
    stale_df, corrected_df = table.read(), apply_corrections(stats_df, corrections_df)
    if table.is_new or (
        intake.has_only_grown() and intake.new_rows("schedules") is None
    ):
        players_df = materialize(
            affected_players(stats_df, corrections_df)
            if table.is_new
            else _find_affected_players(sources, intake)
        )
        stale_df, corrected_df = (
            semi_join(df, players_df, _PLAYER_KEY) for df in (stale_df, corrected_df)
        )
    table.replace(
        stale_df, TRAINING_CONFIG.features(sources.with_box_scores(corrected_df))
    )
    intake.record()
    return table.read()


def _find_affected_players(sources: Sources, intake: Intake) -> DataFrame:
    """Return the player IDs in new stat lines or in any version of a newly corrected stat line."""
    stats_df = sources.player_stats()
    player_dfs = [stats_df.limit(0)]
    if (new_stats_df := intake.new_rows("player_stats")) is not None:
        player_dfs.append(new_stats_df)
    if (new_corrections_df := intake.new_rows("stat_corrections")) is not None:
        correction_history_df = semi_join(
            sources.corrections(), new_corrections_df, ["stat_id"]
        )
        player_dfs.append(affected_players(stats_df, correction_history_df))
    return union_all([df.select(*_PLAYER_KEY) for df in player_dfs]).distinct()


def append_new_season(
    spark: SparkSession,
    data_dir: str,
    *,
    closed_season: int = 2024,
    table_dir: str | None = None,
) -> DataFrame:
    """Append games played after `closed_season` to a feature table stored up to that season.

    Each player's last few closed-season games are stored alongside the table, so an append does
    not rescan closed seasons. An append computes history features for the new games and backfills
    the label of the last closed-season game. Appended rows are those whose label comes from an
    open season. They have `is_new` set, and a later append updates them if more stat lines arrive
    for their season.

    Advance `closed_season` only after that season's final append. The table in the default
    directory is rebuilt from scratch if closed-season data has changed.
    """
    sources = Sources(spark, data_dir)
    config = FeatureConfig(min_games=0, from_next_game=["season"])
    is_open_season = col("season") > closed_season
    allowed_appends = dict.fromkeys(["player_stats", "schedules"], is_open_season)
    job_name = "append_new_season"
    job_dir = resumable_folder(
        sources, job_name, table_dir, closed_season, may_add=allowed_appends
    )
    games_df = select_build_inputs(offensive_games(sources.player_stats()))
    closed_games_df = games_df.where(~is_open_season)
    table = KeyedTable.open(
        spark,
        files.join(job_dir, "features"),
        ["stat_id"],
        lambda: config.features(sources.with_box_scores(closed_games_df)),
    )

    # Each game with points labels the previous game, so a full lookback window needs one extra.
    lookback_df = get_or_create_snapshot(
        spark,
        files.join(job_dir, f"career_tails_{closed_season}"),
        lambda: career_tails(closed_games_df, LONG_SPAN + 1, col(POINTS).isNotNull()),
    )
    recent_games_df = lookback_df.unionByName(games_df.where(is_open_season))
    is_new = col("next_season") > closed_season
    appended_df = config.features(sources.with_box_scores(recent_games_df)).where(
        is_new
    )
    table.replace(table.read().where(is_new), appended_df)
    return table.read().withColumn("is_new", is_new).drop("next_season")
