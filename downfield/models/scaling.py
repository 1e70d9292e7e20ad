"""Feature standardisation using statistics from the training split only."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from downfield.functions.numeric import standardised
from downfield.models.moments import Moments


class EmptySplitError(ValueError):
    """Raised when a split required by a model has no rows."""

    def __init__(self, split: str):
        super().__init__(f"There are no complete rows in the {split} split")


@dataclass(frozen=True, eq=False)
class Scaler:
    """Per-feature mean and population standard deviation. Constant features have a scale of 1."""

    features: tuple[str, ...]
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(cls, moments: Moments) -> "Scaler":
        """Fit a scaler from the training moments."""
        if not moments.count:
            raise EmptySplitError("train")
        has_variance = moments.varies
        return cls(
            moments.names,
            np.where(has_variance, moments.mean, moments.low),
            np.where(has_variance, moments.deviation, 1.0),
        )

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        """Standardise a matrix with one column per feature."""
        return (matrix - self.mean) / self.scale

    def columns(self) -> dict[str, Column]:
        """Return the standardised column expressions, keyed by feature name."""
        return {
            name: standardised(name, mean, scale)
            for name, mean, scale in zip(
                self.features, self.mean, self.scale, strict=True
            )
        }
