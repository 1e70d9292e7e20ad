"""Prediction intervals, quantile curves and bootstrap confidence intervals for error metrics."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    percentile,
    percentile_approx,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
)

from downfield.functions import errors
from downfield.models.scaling import EmptySplitError
from downfield.operators.model_rows import deterministic_uniform

# Intervals are estimated separately for predictions of 0-5, 5-10, 10-15 and 15+ points.
BAND_WIDTH, BAND_COUNT = 5, 4

_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(16)))


def add_prediction_intervals(
    predictions: DataFrame, holdout: DataFrame, coverage: float = 0.8
) -> DataFrame:
    """Add `band`, `lower_points` and `upper_points`, using holdout residuals from the same band.

    The bounds are null for bands with no holdout rows. The offsets have one row per band, so
    they are safe to broadcast.
    """
    prediction = col("prediction")
    tail_prob = (1 - coverage) / 2
    band = least(greatest(floor(prediction / BAND_WIDTH), lit(0)), lit(BAND_COUNT - 1))
    band = band.cast("int").alias("band")
    offsets_df = holdout.groupBy(band).agg(
        percentile_approx(-errors.prediction_error(), [tail_prob, 1 - tail_prob]).alias(
            "_offsets"
        )
    )
    lower, upper = (prediction + col("_offsets")[i] for i in range(2))
    return (
        predictions.select("*", band)
        .join(broadcast(offsets_df), "band", "left")
        .select(
            *predictions.columns,
            "band",
            lower.alias("lower_points"),
            upper.alias("upper_points"),
        )
    )


def bootstrap_errors(
    predictions: DataFrame, num_resamples: int = 400, seed: int = 0
) -> DataFrame:
    """Compute MAE and MSE with 95% bootstrap confidence intervals.

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight in each resample, which
    approximates sampling with replacement and needs no coordination between tasks. Only the
    per-resample partial sums are shuffled.
    """
    losses = {"mae": F.abs(errors.prediction_error()), "mse": errors.squared_error()}
    resample_id = col("_resample")
    weight = col("_weight")
    is_original = resample_id == 0
    means_df = (
        predictions.withColumn(
            "_resample", explode(sequence(lit(0), lit(num_resamples)))
        )
        .withColumn("_draw", deterministic_uniform(predictions, resample_id, seed))
        .withColumn(
            "_weight", when(is_original, 1).otherwise(_sample_poisson(col("_draw")))
        )
        .groupBy(resample_id)
        .agg(
            F.sum(weight).alias("rows"),
            *(
                try_divide(F.sum(weight * loss), F.sum(weight)).alias(metric)
                for metric, loss in losses.items()
            ),
        )
        .unpivot(["_resample", "rows"], list(losses), "metric", "mean")
    )
    resample_mean = when(~is_original, col("mean"))
    return means_df.groupBy("metric").agg(
        min_by("rows", resample_id).alias("row_count"),
        min_by("mean", resample_id).alias("estimate"),
        percentile(resample_mean, 0.025).alias("lower_bound"),
        percentile(resample_mean, 0.975).alias("upper_bound"),
    )


def _sample_poisson(uniform: Column) -> Column:
    cases = (when(uniform < cdf, k) for k, cdf in enumerate(_POISSON_CDF))
    return coalesce(*cases, lit(len(_POISSON_CDF)))


@dataclass(frozen=True, eq=False)
class QuantileCurves:
    """Quantiles of actual points, each modelled as a piecewise linear function of the prediction.

    Scores are concentrated at zero and their variance grows with the prediction, so each quantile
    needs its own curve rather than a fixed offset. `heights` has one row per knot and one column
    per quantile name.
    """

    names: tuple[str, ...]
    knots: np.ndarray
    heights: np.ndarray

    @classmethod
    def fit(
        cls, predictions: DataFrame, levels: Mapping[str, float], num_bins: int
    ) -> "QuantileCurves":
        """Fit one knot per equal-frequency bin of `prediction`, from its quantiles of `actual`."""
        if num_bins < 2:
            raise ValueError("A curve needs at least two knots")
        names = sorted(levels, key=levels.get)
        edges = predictions.approxQuantile(
            "prediction", [i / num_bins for i in range(1, num_bins)], 1e-4
        )
        if not edges:
            raise EmptySplitError("train")
        prediction = col("prediction")
        knot_rows = (
            predictions.groupBy(
                size(F.filter(lit(edges), lambda edge: edge < prediction))
            )
            .agg(
                avg(prediction).alias("at"),
                percentile_approx("actual", [levels[name] for name in names]).alias(
                    "heights"
                ),
            )
            .collect()
        )
        knots, heights = zip(
            *sorted((row.at, row.heights) for row in knot_rows), strict=True
        )
        return cls(tuple(names), np.array(knots), np.array(heights))

    def columns(self) -> dict[str, Column]:
        """Return a column per quantile of the outcome, sorted to prevent quantile crossing."""
        sorted_quantiles = sort_array(array(*map(self._curve, self.heights.T)))
        return {name: sorted_quantiles[i] for i, name in enumerate(self.names)}

    def _curve(self, heights: np.ndarray) -> Column:
        """Interpolate linearly between knots, with slope 0 below the first and 1 above the last."""
        prediction = col("prediction")
        points = list(zip(self.knots.tolist(), heights.tolist(), strict=True))
        curve = when(prediction <= points[0][0], points[0][1])
        for (x0, y0), (x1, y1) in pairwise(points):
            slope = (y1 - y0) / (x1 - x0) if x1 > x0 else 0.0
            curve = curve.when(prediction <= x1, (prediction - x0) * slope + y0)
        return curve.otherwise(prediction + (points[-1][1] - points[-1][0]))
