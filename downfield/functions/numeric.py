"""Numeric expressions over many feature columns.

These expressions are built as SQL strings because the Column API makes several JVM calls per
operator, which adds noticeable latency across forty features.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from downfield.columns import quoted


def _double_literal(value: float) -> str:
    return f"({float(value)!r}D)"


def _is_finite_sql(name: str) -> str:
    """Build a finiteness check. Spark orders NaN above infinity, so one comparison covers both."""
    return f"abs(double({quoted(name)})) < double('infinity')"


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return expr(f"if({_is_finite_sql(name)}, double({quoted(name)}), null)")


def all_finite(names: Iterable[str]) -> Column:
    """Return a predicate for rows in which none of the columns is null, NaN or infinite."""
    return expr(" AND ".join(map(_is_finite_sql, names)) or "true")


def missing_flags(names: Iterable[str]) -> Column:
    """Return an array with one boolean per column, true if the value is null, NaN or infinite."""
    flags = ", ".join(f"({_is_finite_sql(name)}) IS NOT TRUE" for name in names)
    return expr(f"array({flags})")


def standardised(name: str, mean: float, scale: float) -> Column:
    """Standardize the column as `(value - mean) / scale`."""
    return expr(
        f"({quoted(name)} - {_double_literal(mean)}) / {_double_literal(scale)}"
    )


def weighted_sum(
    names: Iterable[str], weights: Iterable[float], offset: float
) -> Column:
    """Return the weighted sum of the columns plus `offset`."""
    terms = [
        f"{quoted(name)} * {_double_literal(weight)}"
        for name, weight in zip(names, weights, strict=True)
    ]
    return expr(" + ".join([_double_literal(offset), *terms]))


def dot_product(names: Iterable[str], weights_col: str) -> Column:
    """Return the dot product of the named columns and the array column `weights_col`."""
    terms = [
        f"{quoted(name)} * {quoted(weights_col)}[{i}]" for i, name in enumerate(names)
    ]
    return expr(" + ".join(terms))


def squared_distance(point_col: str, centroid: Iterable[float]) -> Column:
    """Return the squared Euclidean distance from the array column `point_col` to a centroid."""
    diffs = [
        f"({quoted(point_col)}[{i}] - {_double_literal(coord)})"
        for i, coord in enumerate(centroid)
    ]
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))
