"""Fantasy scoring and stat totals for box-score rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, rint, zeroifnull

from downfield.functions.numeric import weighted_sum

# Points-per-reception (PPR) scoring weights for receptions, receiving yards and touchdowns.
POINT_VALUES = {"rec": 1.0, "rec_yds": 0.1, "rec_td": 6.0}


def ppr_points() -> Column:
    """Compute PPR points from receiving stats only. The result is null if any input is null."""
    return weighted_sum(POINT_VALUES, POINT_VALUES.values(), offset=0.0)


def to_tenths(points_col: str) -> Column:
    """Convert points to whole tenths so that floating-point error does not affect comparisons."""
    return rint(col(points_col) * 10)


def sum_stats(names: Iterable[str]) -> Column:
    """Sum the named counting stats within a row, treating nulls as zero."""
    return sum((zeroifnull(name) for name in names), lit(0))
