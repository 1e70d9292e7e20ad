"""Ridge regression of next-game points on standardised features.

A fit minimises the sum of squared errors plus alpha times the sum of squared coefficients, with an
unpenalised intercept. It is solved exactly from the rows' moments, so fitting every penalty and
measuring each on the validation rows takes one pass over the data in all.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from downfield.columns import LABEL
from downfield.functions.calendar import TEST, TRAIN, VALIDATION
from downfield.functions.numeric import dot_product, weighted_sum
from downfield.models.moments import Moments, compute_grouped_moments, compute_moments
from downfield.models.scaling import EmptySplitError, Scaler
from downfield.operators.model_rows import get_feature_names, filter_by_split
from downfield.runtime.literals import create_small_df

ALPHAS = (0.1, 1.0, 10.0)


@dataclass(frozen=True, eq=False)
class Ridge:
    """A fitted model. Its coefficients are in points per train deviation of each feature."""

    scaler: Scaler
    coefficients: np.ndarray
    intercept: float
    alpha: float
    train_rows: int

    @classmethod
    def fit(cls, train: Moments, features: Sequence[str], alpha: float) -> "Ridge":
        """Fit the label on the features, both of which `train` must summarise."""
        if alpha <= 0:
            raise ValueError(
                "alpha must be positive, as momentum is collinear with other features"
            )
        joint = train.select([*features, LABEL])
        inputs = train.select(features)
        scaler = Scaler.fit(inputs)
        per_unit = inputs.varies / scaler.scale
        gram = inputs.scatter * np.outer(per_unit, per_unit) + alpha * np.eye(
            len(features)
        )
        coefficients = np.linalg.solve(gram, joint.scatter[:-1, -1] * per_unit)
        return cls(
            scaler, coefficients, float(joint.mean[-1]), float(alpha), train.count
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The model's inputs, in the order of its coefficients."""
        return self.scaler.features

    @property
    def weights(self) -> np.ndarray:
        """The coefficients for features in their own units."""
        return self.coefficients / self.scaler.scale

    @property
    def offset(self) -> float:
        """The intercept for features in their own units."""
        return float(self.intercept - self.weights @ self.scaler.mean)

    def prediction(self) -> Column:
        """The model's output, as plain arithmetic on the feature columns."""
        return weighted_sum(self.features, self.weights, self.offset)

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """The model's output for a matrix with one column per feature."""
        return matrix @ self.weights + self.offset

    def rmse(self, rows: Moments) -> float:
        """The root mean squared error over the summarised rows."""
        joint = rows.select([*self.features, LABEL])
        error = np.append(self.weights, -1.0)
        bias = error @ joint.mean + self.offset
        variance = max(error @ joint.scatter @ error / joint.count, 0.0)
        return float(np.sqrt(variance + bias**2))


GroupModels = list[tuple[object, Ridge]]


class Trial(NamedTuple):
    """One fit of a search, and how it did on the validation rows."""

    model: Ridge
    validation_rmse: float


def fit_ridge(train: DataFrame, alpha: float) -> Ridge:
    """One fit on all the given model rows."""
    features = get_feature_names(train)
    return Ridge.fit(compute_moments(train, [*features, LABEL]), features, alpha)


def compute_split_moments(rows: DataFrame) -> dict[str, Moments]:
    """The moments of features and label in each split of the model rows that has any."""
    groups = compute_grouped_moments(rows, [*get_feature_names(rows), LABEL], ["split"])
    return {split: moments for (split,), moments in groups.items()}


def search_penalties(
    splits: Mapping[str, Moments],
    features: Sequence[str],
    alphas: Sequence[float] = ALPHAS,
) -> list[Trial]:
    """Fit every penalty on the train split; best first by validation error, then by alpha."""
    for needed in (TRAIN, VALIDATION):
        if needed not in splits:
            raise EmptySplitError(needed)
    models = [Ridge.fit(splits[TRAIN], features, alpha) for alpha in sorted(alphas)]
    trials = [Trial(model, model.rmse(splits[VALIDATION])) for model in models]
    return sorted(trials, key=lambda trial: trial.validation_rmse)


def tune_ridge(rows: DataFrame, alphas: Sequence[float] = ALPHAS) -> Ridge:
    """The fit that does best on the validation split. It is not refitted on those rows."""
    splits = compute_split_moments(filter_by_split(rows, TRAIN, VALIDATION))
    return search_penalties(splits, get_feature_names(rows), alphas)[0].model


def compare_feature_sets(
    rows: DataFrame, sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """The errors of a model tuned on each named set of features, from one pass over the rows."""
    splits, results = compute_split_moments(rows), []
    for name, features in sets.items():
        model, validation_rmse = search_penalties(splits, features)[0]
        errors = validation_rmse, model.rmse(splits[TEST]) if TEST in splits else None
        results.append((name, len(features), model.train_rows, model.alpha, *errors))
    return create_small_df(
        rows.sparkSession,
        results,
        "feature_set string, feature_count int, train_rows bigint, alpha double, "
        "validation_rmse double, test_rmse double",
    )


def tune_by_group(
    rows: DataFrame, key: str, alphas: Sequence[float] = ALPHAS
) -> GroupModels:
    """A tuned model for each of the few values of `key` that has train and validation rows."""
    features = get_feature_names(rows)
    groups = defaultdict(dict)
    summaries = compute_grouped_moments(
        filter_by_split(rows, TRAIN, VALIDATION), [*features, LABEL], [key, "split"]
    )
    for (value, split), moments in summaries.items():
        groups[value][split] = moments
    return [
        (value, search_penalties(splits, features, alphas)[0].model)
        for value, splits in groups.items()
        if TRAIN in splits and VALIDATION in splits
    ]


def walk_forward_fits(rows: DataFrame, alphas: Sequence[float] = ALPHAS) -> GroupModels:
    """For each season but the first, a fit per penalty on the rows of all earlier seasons."""
    features = get_feature_names(rows)
    names = [*features, LABEL]
    past, fits = Moments.pooled(names, []), []
    for (season,), moments in sorted(
        compute_grouped_moments(rows, names, ["season"]).items()
    ):
        if past.count:
            fits += [(season, Ridge.fit(past, features, alpha)) for alpha in alphas]
        past = past.merge(moments)
    return fits


def predict_by_group(rows: DataFrame, key: str, models: GroupModels) -> DataFrame:
    """Score each row with every model listed for its value of `key`.

    The label becomes `actual`, and the model's `alpha`, `train_rows` and `prediction` are added.
    The table that is broadcast for this has one row per model.
    """
    fields = "alpha double, train_rows bigint, _offset double, _weights array<double>"
    table = create_small_df(
        rows.sparkSession,
        [
            (value, fit.alpha, fit.train_rows, fit.offset, fit.weights)
            for value, fit in models
        ],
        StructType([rows.schema[key], *StructType.fromDDL(fields)]),
    )
    prediction = col("_offset") + dot_product(get_feature_names(rows), "_weights")
    scored = rows.join(broadcast(table), key).withColumn("prediction", prediction)
    return scored.withColumnRenamed(LABEL, "actual").drop("_offset", "_weights")
