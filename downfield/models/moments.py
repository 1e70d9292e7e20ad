"""Mergeable means and co-moments of numeric columns, computed in a single pass.

These are sufficient statistics for scaling, correlations and ridge regression, so a search over
penalties, feature sets or training periods needs no additional pass over the data.
"""

import functools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from downfield.columns import quoted, require_columns
from downfield.runtime.tasks import to_vector_column, vectors_to_matrix, tree_aggregate

# Relative tolerance within which values differ only by floating-point error.
_SAME_VALUE_TOLERANCE = 1e-13


@dataclass(frozen=True, eq=False)
class Moments:
    """Summary statistics. `scatter` holds the sums of products of deviations from `mean`."""

    names: tuple[str, ...]
    count: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, names: Sequence[str], matrix: np.ndarray) -> "Moments":
        """Compute the moments of a matrix with one column per name."""
        if len(matrix) == 0:
            zeros = np.zeros(len(names))
            return cls(tuple(names), 0, zeros, np.outer(zeros, zeros), zeros, zeros)
        mean = matrix.mean(axis=0)
        centred = matrix - mean
        return cls(
            tuple(names),
            len(matrix),
            mean,
            centred.T @ centred,
            matrix.min(0),
            matrix.max(0),
        )

    @classmethod
    def pooled(cls, names: Sequence[str], partials: Iterable["Moments"]) -> "Moments":
        """Merge partial aggregates into the moments of all their rows."""
        return functools.reduce(
            cls.merge, partials, cls.of(names, np.empty((0, len(names))))
        )

    def merge(self, other: "Moments") -> "Moments":
        """Merge with `other` using the pairwise update of Chan, Golub and LeVeque (1979)."""
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        return Moments(
            self.names,
            count,
            self.mean + delta * (other.count / count),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * other.count / count),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def select(self, names: Sequence[str]) -> "Moments":
        """Return the moments of a subset of columns, in the given order."""
        indices = [self.names.index(name) for name in names]
        scatter = self.scatter[np.ix_(indices, indices)]
        return Moments(
            tuple(names),
            self.count,
            self.mean[indices],
            scatter,
            self.low[indices],
            self.high[indices],
        )

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the non-constant columns."""
        return self.high - self.low > _SAME_VALUE_TOLERANCE * np.maximum(
            abs(self.low), abs(self.high)
        )

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviation of each column; exactly 0 for constant columns."""
        return np.sqrt(np.diag(self.scatter) / max(self.count, 1)) * self.varies

    def correlation(self, first: str, second: str) -> float | None:
        """Return the Pearson correlation of two columns, or None if either is constant."""
        pair = self.select([first, second])
        if not pair.varies.all():
            return None
        return float(
            np.clip(pair.scatter[0, 1] / pair.count / pair.deviation.prod(), -1, 1)
        )


# Maps each group key to its moments, serialized as a plain dict for transfer between tasks.
_SerializedMoments = dict[tuple, dict]


def compute_grouped_moments(
    df: DataFrame, names: Sequence[str], group_cols: Sequence[str]
) -> dict[tuple, Moments]:
    """Compute the moments of finite-valued columns per group, such as a split or a season.

    Each task holds one aggregate per group, so `group_cols` must have low cardinality. Groups may
    be of any size.
    """

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[_SerializedMoments]:
        for batch in batches:
            matrix = vectors_to_matrix(batch["_values"], len(names))
            yield {
                key: vars(Moments.of(names, matrix[idx]))
                for key, idx in _iter_group_indices(batch, group_cols)
            }

    require_columns(df, [*group_cols, *names], "Summarising rows")
    vectors = df.select(
        *map(quoted, group_cols), to_vector_column(names).alias("_values")
    )
    groups = tree_aggregate(vectors, summarise_batches, _merge_group_moments) or {}
    return {key: Moments(**fields) for key, fields in groups.items()}


def compute_moments(df: DataFrame, names: Sequence[str]) -> Moments:
    """Compute the moments of finite-valued columns over all rows."""
    return Moments.pooled(names, compute_grouped_moments(df, names, []).values())


def _iter_group_indices(
    batch: pa.RecordBatch, group_cols: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    row_indices = np.arange(batch.num_rows)
    if not group_cols:
        yield (), row_indices
        return
    indexed = pa.table(batch.select(group_cols)).append_column(
        "row", pa.array(row_indices)
    )
    groups = indexed.group_by(list(group_cols), use_threads=False).aggregate(
        [("row", "list")]
    )
    for key, indices in zip(
        groups.select(group_cols).to_pylist(), groups["row_list"], strict=True
    ):
        yield tuple(key.values()), indices.values.to_numpy()


def _merge_group_moments(
    first: _SerializedMoments, second: _SerializedMoments
) -> _SerializedMoments:
    common_keys = first.keys() & second.keys()
    merged = {
        key: vars(Moments(**first[key]).merge(Moments(**second[key])))
        for key in common_keys
    }
    return first | second | merged
