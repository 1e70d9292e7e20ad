"""Data quality checks that find raw rows violating the assumptions of the feature build.

Each check returns the full failing rows, once per violated `rule`. Invalid keys are identified
from the key columns alone, to avoid shuffling every column of the valid rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    isnan,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from downfield.columns import PLAYER_WEEK_KEYS, require_columns
from downfield.operators.joins import bloom_filter_join, union_all
from downfield.operators.lines import STAT_COLUMN_RENAMES
from downfield.runtime.session import run_in_parallel
from downfield.runtime.workspace import materialize

DUPLICATE_KEY_RULE = "repeated_key"

_UNKNOWN_GAME = "unknown_game"
_UNKNOWN_PLAYER = "unknown_player"
_SHARE_COLUMNS = ("target_share", "air_yards_share", "wopr")


def list_box_score_rules() -> list[str]:
    """Return the names of the box-score validation rules."""
    return [*_build_row_level_rules(), _UNKNOWN_PLAYER, DUPLICATE_KEY_RULE]


def find_invalid_box_scores(
    lines: DataFrame, schedules: DataFrame, players: DataFrame
) -> DataFrame:
    """Return the stat lines that violate any rule in `list_box_score_rules`."""
    required_cols = [
        "stat_id",
        *PLAYER_WEEK_KEYS,
        "game_id",
        "targets",
        *STAT_COLUMN_RENAMES,
        *_SHARE_COLUMNS,
    ]
    require_columns(lines, required_cols, "Checking box scores")
    require_columns(schedules, ["game_id"], "Checking box scores against the schedule")
    require_columns(players, ["gsis_id"], "Checking box scores against the register")

    key_violation_dfs = run_in_parallel(
        lines.sparkSession,
        lambda: _find_orphan_rows(
            lines, "game_id", schedules.select("game_id"), _UNKNOWN_GAME
        ),
        lambda: _find_orphan_rows(
            lines, "player_id", players.select("gsis_id"), _UNKNOWN_PLAYER
        ),
        lambda: find_duplicate_rows(lines, PLAYER_WEEK_KEYS, "stat_id"),
    )
    return union_all(
        [
            _explode_rule_violations(lines, _build_row_level_rules(), lines.columns),
            *key_violation_dfs,
        ]
    )


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], id_col: str | None = None
) -> DataFrame:
    """Return all but the first row for each key. Rows with a null key column are never duplicates.

    If no unique `id_col` is given, a surrogate ID is generated to distinguish identical rows.
    """
    require_columns(
        df, [*keys, *([id_col] if id_col else [])], "Checking for repeated keys"
    )
    numbered_df = df
    if id_col is None:
        id_col = "_row_id"
        numbered_df = materialize(df.withColumn(id_col, monotonically_increasing_id()))
    duplicate_keys_df = (
        numbered_df.groupBy(*keys)
        .agg(F.min(id_col).alias("_first"), count("*").alias("_rows"))
        .where(col("_rows") > 1)
    )
    is_duplicate = col(id_col) > col("_first")
    return _explode_rule_violations(
        bloom_filter_join(numbered_df, duplicate_keys_df, keys),
        {DUPLICATE_KEY_RULE: is_duplicate},
        df.columns,
    )


def _build_row_level_rules() -> dict[str, Column]:
    """Map each row-level rule name to the condition under which a row violates it."""
    return {
        "null_player": col("player_id").isNull(),
        "unscorable": greatest(*map(isnull, STAT_COLUMN_RENAMES)),
        "excess_catches": col("receptions") > col("targets"),
        "nan_share": greatest(*map(isnan, _SHARE_COLUMNS)),
        _UNKNOWN_GAME: col("game_id").isNull(),
    }


def _find_orphan_rows(
    df: DataFrame, key: str, reference_df: DataFrame, rule: str
) -> DataFrame:
    """Return rows whose non-null key has no match in `reference_df`."""
    orphan_keys_df = (
        df.select(key)
        .distinct()
        .join(reference_df.toDF(key).distinct(), key, "left_anti")
    )
    return bloom_filter_join(df, orphan_keys_df, [key]).withColumn("rule", lit(rule))


def _explode_rule_violations(
    df: DataFrame, rules: Mapping[str, Column], output_cols: Sequence[str]
) -> DataFrame:
    violations = array(*(when(condition, rule) for rule, condition in rules.items()))
    return df.select(*output_cols, explode(violations).alias("rule")).where(
        col("rule").isNotNull()
    )
