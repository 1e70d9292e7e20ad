"""DataFrame helpers shared by the operators."""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from downfield.columns import keep
from downfield.llm.workers import configure_arrow_batch_size
from downfield.runtime.session import setting
from downfield.runtime.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files.

    Downstream stages read the materialized table, so they survive executor loss, and a retried
    task sees the same rows in the same order.
    """
    configure_arrow_batch_size(df.sparkSession)
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df)


def private_name(purpose: str) -> str:
    """Generate a unique temporary column name that avoids collisions with the caller's columns."""
    return f"_{purpose}_{uuid.uuid4().hex[:12]}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct only once."""
    struct_col = private_name("record")
    with_struct_df = df.withColumn(struct_col, struct)
    fields = with_struct_df.schema[struct_col].dataType.names
    return with_struct_df.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def row_identity_key(*columns: str, text: str) -> Column:
    """Build a compact, null-safe composite key from `columns` and a hash of the text."""
    key_fields = (col(column).alias(f"part_{i}") for i, column in enumerate(columns))
    return F.struct(*key_fields, xxhash64(text).alias("text_hash"))


def select_by_identity(
    df: DataFrame, key: Column, selection_df: DataFrame
) -> DataFrame:
    """Return one matching row for each `identity` in `selection_df`, repeated `copies` times.

    Rows with the same key are deduplicated before the shuffle, so duplicates do not cause skew.
    """
    key_col = private_name("identity")
    copies_col = private_name("copies")
    selected_keys_df = (
        selection_df.where(col("copies") > 0)
        .select("identity", "copies")
        .toDF(key_col, copies_col)
    )
    # With identical join key types, the join reuses the shuffle from the deduplication.
    keyed_df = df.withColumn(
        key_col, key.cast(selected_keys_df.schema[key_col].dataType)
    )
    joined_df = keyed_df.dropDuplicates([key_col]).join(selected_keys_df, key_col)
    return keep(
        joined_df.withColumn(copies_col, explode_range(col(copies_col))), df.columns
    )


def num_chunks(total: float | None, size: float) -> int:
    """Return the number of chunks of at most `size` needed to hold `total`, with a minimum of 1."""
    return max(1, math.ceil((total or 0) / size))


def hash_bucket(*keys: Column | str, among: Column | int) -> Column:
    """Hash the keys to a deterministic bucket id in [0, `among`)."""
    return pmod(xxhash64(*keys), lit(among))


def explode_range(count: Column | int) -> Column:
    """Generate one row per integer in [0, `count`). `count` must be at least 1."""
    return explode(sequence(lit(0).cast("bigint"), lit(count) - 1))


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `value` over rows with the same keys.

    Range partitioning keeps partitions balanced even for skewed keys. Each partition computes a
    local running sum and adds the totals of the preceding partitions. `df` is scanned twice, so it
    should be cheap to read.
    """
    range_col, value_col, offset_col = map(private_name, ("range", "value", "carried"))
    partitioned_df = staged(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {
                range_col: F.struct(spark_partition_id().alias(range_col), *keys),
                value_col: value,
            }
        )
    )
    offset_window = Window.partitionBy(*(col(range_col)[key] for key in keys)).orderBy(
        range_col
    )
    totals_df = partitioned_df.groupBy(range_col).agg(F.sum(value_col).alias(value_col))
    offsets_df = totals_df.select(
        range_col,
        (F.sum(value_col).over(offset_window) - col(value_col)).alias(offset_col),
    )

    local_window = (
        Window.partitionBy(range_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col(offset_col) + F.sum(value_col).over(local_window) - col(value_col)
    return (
        partitioned_df.join(offsets_df, range_col)
        .withColumn(output_col, prefix_sum)
        .drop(range_col, value_col, offset_col)
    )
