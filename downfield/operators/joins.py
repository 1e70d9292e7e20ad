"""Joins that handle data skew, where one key accounts for a large share of a table.

None of them forces a broadcast of a side table, since those tables grow with the league. Adaptive
Query Execution broadcasts a side that is small enough, and otherwise splits skewed partitions.
"""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from downfield.columns import ROW_ID_COLUMNS, keep, existing_columns, quoted
from downfield.runtime.sizing import (
    should_check_for_skew,
    get_min_slice_rows,
    get_shuffle_partitions,
)
from downfield.runtime.workspace import materialize

_SAMPLED_ROWS_PER_SLICE = 64

# Bloom filter size in 64-bit words. With a million keys, the false positive rate is about 1%.
_BLOOM_FILTER_WORDS = 2**18


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it, on its grouping key, to a skewed table.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its key and would skip that shuffle unless it is rebalanced first.
    """
    return aggregated_df.hint("rebalance")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left-sided equi-join that treats null keys as equal."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = (
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_keys),
        functools.reduce(operator.and_, conditions),
        how,
    )
    return joined_df.drop(*right_keys.values())


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_proxy: DataFrame | None = None,
) -> DataFrame:
    """Perform a left equi-join, salting hot keys to handle skew on either side.

    Rows with a hot key are spread across salt buckets, and matching rows from the other side are
    replicated to each bucket. If given, `left_proxy` is sampled for hot keys instead of `left`. It
    should be cheaper to compute and have roughly the same keys.
    """
    keys, right = list(keys), right.dropna(subset=list(keys))
    hot_right = _sample_hot_key_hashes(right, keys)
    hot_left = sorted(
        {*_sample_hot_key_hashes(left if left_proxy is None else left_proxy, keys)}
        - {*hot_right}
    )
    if not (hot_left or hot_right):
        return left.join(right, keys, "left")

    key_hash = xxhash64(*keys)
    num_salts = get_shuffle_partitions(right.sparkSession)

    def compute_salt(df: DataFrame, hot_hashes: list[int]) -> Column:
        row_hash = xxhash64(
            *(existing_columns(df, ROW_ID_COLUMNS) or map(quoted, df.columns))
        )
        return when(
            key_hash.isin(hot_hashes), pmod(row_hash, lit(num_salts))
        ).otherwise(0)

    all_salts = sequence(lit(0), lit(num_salts - 1))
    right_salts = when(key_hash.isin(hot_left), all_salts).otherwise(
        array(compute_salt(right, hot_right))
    )
    right = right.withColumn("_salt", explode(right_salts))
    salted_keys = [*keys, "_salt"]
    left = left.withColumn("_salt", compute_salt(left, hot_left))
    if hot_right:
        # Replicate only to buckets that have right rows, to avoid spurious unmatched output rows.
        used_salts_df = right.where(key_hash.isin(hot_right)).select(
            *keys, col("_salt").alias("_group")
        )
        salt_map_df = prepare_for_skew_join(used_salts_df.distinct()).withColumn(
            "_salt", lit(0).cast("bigint")
        )
        replicated_df = left.join(salt_map_df, salted_keys, "left")
        left = replicated_df.withColumn("_salt", coalesce("_group", "_salt")).drop(
            "_group"
        )
    return left.join(right, salted_keys, "left").drop("_salt")


def _sample_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of keys estimated to exceed one slice, capped at the shuffle partition count."""
    if not should_check_for_skew(df):
        return []
    spark = df.sparkSession
    threshold = min(_SAMPLED_ROWS_PER_SLICE, get_min_slice_rows(spark))
    hot_keys_df = (
        df.sample(threshold / get_min_slice_rows(spark), seed=0)
        .groupBy(xxhash64(*keys).alias("hash"))
        .count()
        .where(col("count") > threshold)
        .orderBy(desc("count"))
        .limit(get_shuffle_partitions(spark))
    )
    return [row.hash for row in hot_keys_df.collect()]


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key exists in `right`, preserving column order."""
    right_keys_df = prepare_for_skew_join(right.select(*keys).distinct())
    return keep(left.join(right_keys_df, list(keys), "left_semi"), left.columns)


def bloom_filter_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner equi-join optimized for the case where few left rows have a match.

    A fixed-size Bloom filter drops unmatched rows before the shuffle. Its false positive rate
    grows with the number of keys, but the join itself removes any false positives. Key types must
    be the same on both sides.
    """
    right = materialize(right)
    key_hash = xxhash64(*keys)
    bit_positions = (
        shiftrightunsigned(key_hash, shift) % 64 for shift in (40, 46, 52, 58)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    )
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    mask = functools.reduce(_bitwise_or, bits)
    bloom_filter_df = right.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return left.join(broadcast(bloom_filter_df), may_match, "left_semi").join(
        right, list(keys)
    )


def _bitwise_or(first: Column, second: Column) -> Column:
    return first.bitwiseOR(second)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return functools.reduce(lambda first, second: first.unionByName(second), dfs)
