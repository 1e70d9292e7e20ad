"""Permutation importance: the drop in a model's R-squared when one feature is permuted."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, try_divide, var_pop, when

from downfield.columns import LABEL
from downfield.models.network import Network, Passes
from downfield.models.scoring import Model
from downfield.operators.model_rows import deterministic_uniform
from downfield.runtime.sizing import get_shuffle_partitions
from downfield.runtime.tasks import to_vector_column, vectors_to_matrix


def permutation_importance(
    df: DataFrame, model: Model, repeats: int = 5, seed: int = 0, block_rows: int = 512
) -> DataFrame:
    """Return the `baseline_r2` and `importance` (mean drop in R-squared) for each `feature`.

    All rows are used. They are randomly assigned to blocks of about `block_rows` and permuted
    cyclically within each block, so a row is equally likely to get its value from any other row.
    A global permutation of n rows would leave a value in place with probability 1/n, so the drop
    is scaled to match. Both metrics are null if the label is constant.
    """
    num_rows, variance = df.agg(
        count("*"), when(F.min(LABEL) < F.max(LABEL), var_pop(LABEL))
    ).first()

    def permute_block(key: tuple, block: pa.Table) -> pa.Table:
        sorted_block = block.sort_by("_place")
        rng = np.random.default_rng([seed, key[0].as_py()])
        matrix = vectors_to_matrix(sorted_block["_values"], len(model.features))
        return _compute_error_increases(
            model, matrix, sorted_block[LABEL].to_numpy(), repeats, rng
        )

    total_sum_squares = lit(variance and variance * num_rows).cast("double")
    num_blocks = max(math.ceil(num_rows / block_rows), 1)
    permuted_fraction = 1 - 1 / max(num_rows, 1)
    feature_vector = to_vector_column(model.features)
    return (
        df.select(
            feature_vector.alias("_values"),
            LABEL,
            deterministic_uniform(df, "block", seed).alias("_place"),
        )
        .withColumn("_block", floor(col("_place") * num_blocks))
        # Blocks are small but compute-heavy, so stop Spark from coalescing partitions by size.
        .repartition(min(num_blocks, get_shuffle_partitions(df.sparkSession)), "_block")
        .groupBy("_block")
        .applyInArrow(permute_block, "feature string, baseline double, increase double")
        .groupBy("feature")
        .agg(
            (1 - try_divide(F.sum("baseline"), total_sum_squares)).alias("baseline_r2"),
            try_divide(F.sum("increase") * permuted_fraction, total_sum_squares).alias(
                "importance"
            ),
        )
    )


def _compute_error_increases(
    model: Model,
    matrix: np.ndarray,
    labels: np.ndarray,
    repeats: int,
    rng: np.random.Generator,
) -> pa.Table:
    """Return a block's sum of squared errors and its mean increase per permuted feature."""
    matrix, predict = _prepare_block_scorer(model, matrix)

    def sum_squared_errors() -> float:
        return float(np.square(predict() - labels).sum())

    baseline = sum_squared_errors()
    increases = np.zeros(len(model.features))
    for feature_idx, values in enumerate(matrix.T.copy()):
        for _ in range(repeats):
            cycle = rng.permutation(len(values))
            matrix[cycle, feature_idx] = values[np.roll(cycle, 1)]
            increases[feature_idx] += (sum_squared_errors() - baseline) / repeats
        matrix[:, feature_idx] = values
    return pa.table(
        {
            "feature": model.features,
            "baseline": [baseline] * len(increases),
            "increase": increases,
        }
    )


def _prepare_block_scorer(
    model: Model, matrix: np.ndarray
) -> tuple[np.ndarray, Callable[[], np.ndarray]]:
    """Return an input matrix to permute in place and a function that scores its current values.

    Scaling a column commutes with permuting it, so a network's inputs are standardised only once.
    """
    if not isinstance(model, Network):
        return matrix, lambda: model.predict(matrix)
    passes = Passes(model, len(matrix))
    label_scaler = model.label_scaler
    passes.inputs[:] = model.scaler.apply(matrix)
    return (
        passes.inputs,
        lambda: passes.output() * label_scaler.scale + label_scaler.mean,
    )
