"""Prediction error diagnostics. All functions expect `actual` and `prediction` columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    desc,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    stddev_pop,
    struct,
    try_divide,
    zeroifnull,
)

from downfield.columns import ROW_ID_COLUMNS, existing_columns
from downfield.functions import errors
from downfield.functions.scoring import to_tenths
from downfield.operators.ranking import compute_average_ranks, top_n_per_key
from downfield.operators.sequences import sequences

# Prevents floating-point error from assigning a value on a bin edge to the lower bin.
_BIN_EDGE_EPSILON = 1e-9


def binned_comparison(predictions: DataFrame, num_bins: int) -> DataFrame:
    """Compute a 2D histogram of actual vs. predicted points, with the means of each cell.

    Both axes span the range of the actuals; out-of-range predictions are clamped to the outer bins.
    """
    range_min, range_max = predictions.agg(F.min("actual"), F.max("actual")).first()

    def assign_bin(col_name: str) -> Column:
        if range_min == range_max:
            return lit(0)
        bin_index = floor(
            num_bins * (col(col_name) - range_min) / (range_max - range_min)
            + _BIN_EDGE_EPSILON
        )
        return least(greatest(bin_index, lit(0)), lit(num_bins - 1)).cast("int")

    return predictions.groupBy(
        assign_bin("actual").alias("actual_bin"),
        assign_bin("prediction").alias("predicted_bin"),
    ).agg(
        errors.row_count(),
        avg("actual").alias("mean_actual"),
        avg("prediction").alias("mean_prediction"),
        lit(range_min).cast("double").alias("range_min"),
        lit(range_max).cast("double").alias("range_max"),
    )


def decile_means(predictions: DataFrame) -> DataFrame:
    """Compute the mean prediction and mean actual per split and exact prediction decile.

    Decile 1 holds the lowest predictions. The split sizes have one row per split, so they are
    safe to broadcast.
    """
    split_sizes_df = predictions.groupBy("split").agg(count("*").alias("_size"))
    return (
        sequences(
            predictions,
            ["split"],
            ["prediction", *existing_columns(predictions, ROW_ID_COLUMNS)],
        )
        .with_earlier_sums({"_below": lit(1)})
        .rows()
        .join(broadcast(split_sizes_df), "split")
        .groupBy("split", expr("int(10 * _below div _size) + 1").alias("decile"))
        .agg(
            errors.row_count(),
            avg("prediction").alias("mean_prediction"),
            avg("actual").alias("mean_actual"),
        )
    )


def ranking_metrics(predictions: DataFrame, keys: Sequence[str], top: int) -> DataFrame:
    """Compute per-group rank correlation and the overlap of the predicted and actual `top` rows.

    `spearman` is the correlation of average ranks, and is null if either column is constant.
    """
    keys, id_cols = list(keys), existing_columns(predictions, ROW_ID_COLUMNS)
    df = predictions.select(
        *keys, *id_cols, "prediction", to_tenths("actual").alias("actual")
    )
    predicted_rank = col("_predicted_rank")
    actual_rank = col("_actual_rank")
    stddev_product = stddev_pop(predicted_rank) * stddev_pop(actual_rank)
    correlations_df = (
        df.join(
            compute_average_ranks(df, keys, "prediction", "_predicted_rank"),
            [*keys, "prediction"],
        )
        .join(
            compute_average_ranks(df, keys, "actual", "_actual_rank"), [*keys, "actual"]
        )
        .groupBy(*keys)
        .agg(
            errors.row_count(),
            try_divide(covar_pop(predicted_rank, actual_rank), stddev_product).alias(
                "spearman"
            ),
        )
    )

    def get_top_rows(sort_col: str) -> DataFrame:
        return top_n_per_key(df, keys, [desc(sort_col), *id_cols], top).select(
            *keys, *id_cols
        )

    hits_df = (
        get_top_rows("prediction")
        .intersect(get_top_rows("actual"))
        .groupBy(*keys)
        .count()
    )
    return correlations_df.join(hits_df, keys, "left").select(
        *correlations_df.columns, zeroifnull("count").alias("top_hits")
    )


def segment_errors(predictions: DataFrame, segments: Mapping[str, Column]) -> DataFrame:
    """Compute bias, MAE and RMSE for each value of each segment in a single pass."""
    segment_structs = (
        struct(
            lit(segment).alias("segment"), value.cast("string").alias("segment_value")
        )
        for segment, value in segments.items()
    )
    return (
        predictions.select("actual", "prediction", inline(array(*segment_structs)))
        .groupBy("segment", "segment_value")
        .agg(errors.row_count(), errors.bias(), errors.mae(), errors.rmse())
    )
