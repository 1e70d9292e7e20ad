"""Longer-term player form features: volatility, usage trends and exponential smoothing.

All features are computed from the player's prior games only, excluding the current row.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    regr_slope,
    row_number,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from downfield.columns import POINTS
from downfield.functions.history import LONG_SPAN, previous_games_window
from downfield.functions.numeric import finite_or_null
from downfield.functions.scoring import to_tenths
from downfield.operators.joins import null_safe_join, prepare_for_skew_join
from downfield.operators.sequences import Sequences, sequences
from downfield.runtime.workspace import materialize

VOLATILITY_FEATURES = (
    *(f"points_{agg}_{LONG_SPAN}" for agg in ("min", "max", "sd")),
    *(f"career_{agg}" for agg in ("games", "mean", "sd")),
)
_SLOPE_FEATURES = {
    f"{stat}_slope_{LONG_SPAN}": stat for stat in ("targets", "target_share")
}
TREND_FEATURES = (*_SLOPE_FEATURES, "targets_season_mean")

# Base-10 exponent limits for doubles: safely below overflow, and where values underflow to zero.
_MAX_SAFE_EXPONENT = 200
_UNDERFLOW_EXPONENT = 324


def add_volatility(career_seqs: Sequences) -> Sequences:
    """Add the five-game min, max and stddev of points, and the career game count, mean and stddev.

    Career sums use integer tenths of a point, so they are exact and constant scores have a
    standard deviation of 0.
    """
    rolling_window = previous_games_window(career_seqs.window(), LONG_SPAN)
    tenths = to_tenths(POINTS)
    game_count = col("career_games")
    total = col("_total")
    sum_squares = col("_squares")
    variance = greatest(sum_squares - total * (total / game_count), lit(0.0)) / (
        game_count - 1
    )
    rolling_stats = {
        f"points_min_{LONG_SPAN}": F.min(POINTS).over(rolling_window),
        f"points_max_{LONG_SPAN}": F.max(POINTS).over(rolling_window),
        f"points_sd_{LONG_SPAN}": stddev_samp(POINTS).over(rolling_window),
    }
    sum_terms = {
        "career_games": _has_points_flag(),
        "_total": tenths,
        "_squares": tenths * tenths,
    }
    career_stats = {
        "career_mean": when(game_count > 0, total / game_count / 10),
        "career_sd": when(game_count > 1, sqrt(variance) / 10),
    }
    summed_seqs = career_seqs.with_columns(rolling_stats).with_earlier_sums(sum_terms)
    return summed_seqs.with_columns(career_stats).without("_total", "_squares")


def add_usage_trends(career_seqs: Sequences) -> Sequences:
    """Add five-game slopes of targets and target share, and season-to-date mean targets."""
    window = career_seqs.window()
    rolling_window = previous_games_window(window, LONG_SPAN)
    targets = col("targets")
    slopes = {
        name: regr_slope(finite_or_null(stat), "_number").over(rolling_window)
        for name, stat in _SLOPE_FEATURES.items()
    }
    sum_terms = {"_targets": targets, "_known": targets.isNotNull().cast("int")}
    return (
        career_seqs.with_columns({"_number": row_number().over(window)})
        .with_columns(slopes)
        .with_earlier_sums(sum_terms, "season")
        .with_columns({"targets_season_mean": try_divide("_targets", "_known")})
        .without("_number", *sum_terms)
    )


def exponentially_smoothed_points(
    career_seqs: Sequences, spans: Sequence[int]
) -> DataFrame:
    """Return the key and order columns, with an EWMA `points_smooth_<span>` for each span (> 1).

    The level is initialized to the player's first score and updated with a smoothing factor of
    2 / (span + 1). Games with null points leave it unchanged.

    The recurrence is computed as a cumulative sum by dividing each score by its cumulative decay.
    These terms grow without bound, so to avoid overflow the sum restarts for each block of a few
    hundred scores, and each full block's contribution is carried forward to later blocks.
    """
    decays = {f"points_smooth_{span}": 1 - 2 / (span + 1) for span in spans}
    block_size = int(_MAX_SAFE_EXPONENT / -math.log10(min(decays.values())))
    keys = list(career_seqs.keys)
    order_cols = list(career_seqs.order)
    prior_count = col("_seen")
    indexed_df = materialize(
        career_seqs.with_earlier_sums({"_seen": _has_points_flag()}).rows(
            *keys,
            *order_cols,
            POINTS,
            prior_count,
            floor(prior_count / block_size).alias("_block"),
        )
    )

    block_offset = prior_count % block_size
    terms = {
        name: when(prior_count == 0, 1.0).otherwise(1 - decay)
        * col(POINTS)
        / F.pow(decay, block_offset + 1)
        for name, decay in decays.items()
    }
    block_sums_df = (
        sequences(indexed_df, [*keys, "_block"], order_cols)
        .with_earlier_sums(terms)
        .rows()
    )
    start_levels_df = _block_start_levels(indexed_df, keys, terms, decays, block_size)
    levels = {
        name: when(
            prior_count > 0,
            (col(name) + zeroifnull(f"_start_{name}")) * F.pow(decay, block_offset),
        )
        for name, decay in decays.items()
    }
    joined_df = null_safe_join(
        block_sums_df, prepare_for_skew_join(start_levels_df), [*keys, "_block"], "left"
    )
    return joined_df.withColumns(levels).drop(POINTS, "_seen", "_block")


def _has_points_flag() -> Column:
    return col(POINTS).isNotNull().cast("int")


def _block_start_levels(
    indexed_df: DataFrame,
    keys: Sequence[str],
    terms: Mapping[str, Column],
    decays: Mapping[str, float],
    size: int,
) -> DataFrame:
    """Compute the starting EWMA level, `_start_<name>`, of each block after a career's first.

    Each full block contributes to all later blocks until its decay factor underflows to zero.
    """
    max_distance = math.ceil(
        _UNDERFLOW_EXPONENT / (size * -math.log10(max(decays.values())))
    )
    distance = col("_distance")
    block_totals = (F.sum(term).alias(name) for name, term in terms.items())
    start_levels = (
        F.sum(col(name) * decay**size * F.pow(decay**size, distance)).alias(
            f"_start_{name}"
        )
        for name, decay in decays.items()
    )
    return (
        indexed_df.groupBy(*keys, "_block")
        .agg(count(POINTS).alias("_scores"), *block_totals)
        .where(col("_scores") == size)
        .withColumn("_distance", explode(sequence(lit(0), lit(max_distance))))
        .groupBy(*keys, (col("_block") + distance + 1).alias("_block"))
        .agg(*start_levels)
    )
