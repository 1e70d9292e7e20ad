"""Generate predictions from a fitted model and compute evaluation metrics."""

from collections.abc import Sequence
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from downfield.columns import (
    LABEL,
    PLAYER_WEEK_KEYS,
    ROW_ID_COLUMNS,
    existing_columns,
    require_columns,
)
from downfield.functions import errors
from downfield.functions.numeric import all_finite


class Model(Protocol):
    """A fitted regression model that predicts next-game points."""

    @property
    def features(self) -> Sequence[str]:
        """Names of the input feature columns."""

    def prediction(self) -> Column:
        """Return a column expression that computes the prediction from the feature columns."""

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return predictions for a matrix with one column per feature."""


def build_predictions(
    df: DataFrame, model: Model, keeping: Sequence[str] = ()
) -> DataFrame:
    """Select the ID, split and `keeping` columns, the label as `actual`, and the `prediction`."""
    require_columns(df, model.features, "Applying the model")
    return df.select(
        *existing_columns(df, [*ROW_ID_COLUMNS, *PLAYER_WEEK_KEYS, "split"]),
        *keeping,
        col(LABEL).alias("actual"),
        model.prediction().alias("prediction"),
    )


def add_predictions(
    df: DataFrame, model: Model, keep_incomplete: bool = False
) -> DataFrame:
    """Add a `prediction` column to feature rows.

    Rows with a null or non-finite feature are dropped, or get a null prediction if
    `keep_incomplete` is set.
    """
    require_columns(df, model.features, "Applying the model")
    is_complete = all_finite(model.features)
    if keep_incomplete:
        return df.withColumn("prediction", when(is_complete, model.prediction()))
    return df.where(is_complete).withColumn("prediction", model.prediction())


def compute_regression_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute row count, MAE, RMSE and R2 of `prediction` vs. `actual`, overall or per group."""
    return predictions.groupBy(*group_cols).agg(
        errors.row_count(), errors.mae(), errors.rmse(), errors.r2()
    )
