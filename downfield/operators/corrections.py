"""Stat corrections: full-row updates, inserts and deletes from later extracts of the source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, struct, when

from downfield.columns import POINTS
from downfield.operators.joins import semi_join
from downfield.operators.lines import score_stat_lines
from downfield.operators.ranking import last_per_key

PRECEDENCE_COLUMNS = ("published_at", "correction_id")


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest published correction per stat line, breaking ties by highest ID."""
    return last_per_key(corrections, ["stat_id"], PRECEDENCE_COLUMNS)


def superseding_corrections(corrections: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each stat line's latest correction if it supersedes the `applied` one, if any."""
    precedence = struct(*PRECEDENCE_COLUMNS)
    applied_precedence = col("_standing")
    return (
        latest_corrections(corrections)
        .join(
            applied.select("stat_id", precedence.alias("_standing")), "stat_id", "left"
        )
        .where(applied_precedence.isNull() | (precedence > applied_precedence))
        .drop("_standing")
    )


def restated_lines(corrections: DataFrame) -> DataFrame:
    """Return the stat lines to upsert from the latest corrections, excluding voided lines."""
    upserts_df = latest_corrections(corrections).where(~col("is_void"))
    return upserts_df.drop("correction_id", "is_void")


def apply_corrections(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert corrected stat lines and delete voided ones.

    A correction always overrides the original line, regardless of their timestamps.
    """
    unchanged_df = lines.join(
        corrections.select("stat_id").distinct(), "stat_id", "left_anti"
    )
    return unchanged_df.unionByName(restated_lines(corrections))


def affected_players(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the distinct `player_id` values across all versions of the corrected stat lines."""
    originals_df = semi_join(
        lines.select("stat_id", "player_id"), corrections, ["stat_id"]
    )
    return (
        originals_df.select("player_id")
        .unionByName(corrections.select("player_id"))
        .distinct()
    )


def diff_lines(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the stat lines added, removed or changed between two snapshots, with their points.

    A line that differs only in `published_at` is treated as unchanged.
    """
    compare_cols = [
        name for name in old_df.columns if name not in ("stat_id", "published_at")
    ]

    def prepare_snapshot(lines: DataFrame, name: str) -> DataFrame:
        scored_df = score_stat_lines(lines.withColumn(name, struct(*compare_cols)))
        return scored_df.select("stat_id", name, col(POINTS).alias(f"{name}_points"))

    before, after = col("old"), col("new")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_cols = (
        when(expr(f"NOT old.`{name}` <=> new.`{name}`"), name) for name in compare_cols
    )
    return (
        prepare_snapshot(old_df, "old")
        .join(prepare_snapshot(new_df, "new"), "stat_id", "full")
        .where(~before.eqNullSafe(after))
        .select(
            "stat_id",
            change_type.alias("change"),
            when(change_type == "changed", concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
            "old_points",
            "new_points",
        )
    )
