"""Select and rank rows within groups without shuffling an entire group to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    max_by,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from downfield.operators.sequences import sequences


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    selected_row = agg_func(struct(*df.columns), struct(*order_by)).alias("_picked")
    return df.groupBy(*keys).agg(selected_row).select("_picked.*")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full first row for each key. Each task shuffles only one row per key."""
    return _select_row_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full last row for each key. Nulls sort first."""
    return _select_row_per_key(df, keys, order_by, max_by)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows for each key, with a 1-based `rank`.

    Spark also applies limits of up to 1,000 before the shuffle, so each task sends only `n` rows
    per key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= n)


def top_k(df: DataFrame, score_col: str, k: int, tie_break: str) -> DataFrame:
    """Return the top `k` rows by descending score, with a 1-based `rank` as the first column."""
    sortable_row = struct(
        (-col(score_col)).alias("score"), tie_break, struct("*").alias("row")
    )
    return (
        df.where(col(score_col).isNotNull())
        .orderBy(desc(score_col), tie_break)
        .limit(k)
        .agg(sort_array(collect_list(sortable_row)).alias("places"))
        .select(posexplode("places.row").alias("index", "row"))
        .select((col("index") + 1).alias("rank"), "row.*")
    )


def compute_average_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each distinct value per key with its average ascending rank in `output_col`.

    Ties are aggregated before ranking, so a very frequent value costs no more than any other.
    """
    tie_count = col("_tied")
    value_counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("_tied"))
    ranked_seqs = sequences(value_counts_df, keys, [value_col]).with_earlier_sums(
        {"_below": tie_count}
    )
    return ranked_seqs.rows(
        *keys, value_col, (col("_below") + (tie_count + 1) / 2).alias(output_col)
    )
