"""Sizing heuristics for detecting and splitting skewed keys."""

from pyspark.sql import DataFrame, SparkSession

MIN_SLICE_ROWS_SETTING = "spark.downfield.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 65_536

# Deliberately several times the stored row size, because skew detection costs about as much as
# processing a few slices in one task.
_BYTES_PER_ROW = 128


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the smallest slice size, in rows, worth splitting a skewed key into."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))


def should_check_for_skew(df: DataFrame) -> bool:
    """Return whether the DataFrame's inputs are large enough to justify skew detection.

    Uses plan statistics only, and treats an input of unknown size as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return input_bytes > get_min_slice_rows(df.sparkSession) * _BYTES_PER_ROW
