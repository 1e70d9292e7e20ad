"""Skew-tolerant window functions over sequences of any length.

A Spark window sends all rows for a key to one task. Real careers are short, but a placeholder or
null ID can account for a large share of the table. A sequence that is too large for one task is
therefore split into slices at sampled split points, and each slice is windowed independently:

    sequence   a b c d e f g h i j k l
    slice 0    a b c d e f(g h)
    slice 1           (e f)g h i j k l

Rows near a split point are copied to the adjacent slice as overlap rows, shown in parentheses, so
lags, leads and trailing frames see the same neighbours as they would without the split. Cumulative
aggregates are combined with the totals of the preceding slices. Results are exact for any choice
of split points, and any chain of windows and filters still needs only one shuffle.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from downfield.operators.joins import null_safe_join
from downfield.runtime.sizing import (
    should_check_for_skew,
    get_min_slice_rows,
    get_shuffle_partitions,
)

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 256
_MAX_SLICES_WITHOUT_SPLIT = 4
_CUTS_PER_RANGE = 256
_LOSSLESS_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

_SLICE_COL = "_slice"
_IS_OVERLAP_COL = "_borrowed"
_BOUNDARY_COUNT_COL = "_marks_passed"
_TIE_BREAK_COL = "_tie_break"
_IS_COUNTED_COL = "_counts"
_RANGE_COL = "_range"
_UNSPLIT_SLICE_ID = -1


class NoSplitPointError(Exception):
    """Raised when a run of rows is too long for one task and none of them satisfies `counting`."""


@dataclass(frozen=True)
class Sequences:
    """A DataFrame organized as one ordered sequence per key. Create instances with `sequences`."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_sliced: bool = False

    def group(self, *partition_cols: str) -> WindowSpec:
        """Return an unordered window partitioned by the keys, the slice and `partition_cols`."""
        return Window.partitionBy(
            *self.keys, *([_SLICE_COL] if self.is_sliced else []), *partition_cols
        )

    def window(self, *partition_cols: str) -> WindowSpec:
        """Return the ordered `group` window, for functions that look no further than `reach`."""
        return self.group(*partition_cols).orderBy(
            *(name for name in self.order if name not in partition_cols)
        )

    def with_columns(self, columns: Mapping[str, Column]) -> "Sequences":
        """Add columns, usually computed over `window()`."""
        return replace(self, frame=self.frame.withColumns(dict(columns)))

    def without(self, *columns: str) -> "Sequences":
        """Drop columns."""
        return replace(self, frame=self.frame.drop(*columns))

    def where(self, condition: Column) -> "Sequences":
        """Filter rows. Subsequent windows see only the rows that match."""
        return replace(self, frame=self.frame.where(condition))

    def with_earlier_sums(
        self, exprs: Mapping[str, Column], *partition_cols: str
    ) -> "Sequences":
        """Add the cumulative sum of each expression over all preceding rows, or 0 if none.

        The sums reset whenever one of `partition_cols` changes. These must be leading order columns.
        """
        summed_seqs = self._with_earlier(exprs, partition_cols, F.sum, _null_safe_add)
        return summed_seqs.with_columns({name: zeroifnull(name) for name in exprs})

    def with_earlier_maxima(self, exprs: Mapping[str, Column]) -> "Sequences":
        """Add the cumulative maximum of each expression over all preceding rows, or null if none."""
        return self._with_earlier(exprs, (), F.max, greatest)

    def rows(self, *columns: Column | str) -> DataFrame:
        """Return a DataFrame of the given columns (all by default), with overlap rows removed."""
        df = self.frame.where(~col(_IS_OVERLAP_COL)) if self.is_sliced else self.frame
        return (
            df.select(*columns)
            if columns
            else df.drop(_SLICE_COL, _IS_OVERLAP_COL, _TIE_BREAK_COL)
        )

    def _with_earlier(
        self,
        exprs: Mapping[str, Column],
        partition_cols: Sequence[str],
        agg_func: Callable[..., Column],
        combine_func: Callable[[str, str], Column],
    ) -> "Sequences":
        if self.is_sliced:
            exprs = {
                name: when(~col(_IS_OVERLAP_COL), expr) for name, expr in exprs.items()
            }
        preceding_rows = _preceding_rows_window(self.window(*partition_cols))
        partial_seqs = self.with_columns(
            {name: agg_func(expr).over(preceding_rows) for name, expr in exprs.items()}
        )
        if not self.is_sliced:
            return partial_seqs

        group_keys = [*self.keys, *partition_cols]
        carry_cols = {name: f"_carried_{name}" for name in exprs}
        preceding_slices = _preceding_rows_window(
            Window.partitionBy(*group_keys).orderBy(_SLICE_COL)
        )
        carry_df = (
            self.frame.where(col(_SLICE_COL) != _UNSPLIT_SLICE_ID)
            .groupBy(*group_keys, _SLICE_COL)
            .agg(
                *(
                    agg_func(expr).alias(carry_cols[name])
                    for name, expr in exprs.items()
                )
            )
            .withColumns(
                {
                    name: agg_func(name).over(preceding_slices)
                    for name in carry_cols.values()
                }
            )
            .dropna(how="all", subset=list(carry_cols.values()))
        )
        # Safe to broadcast: only one group spans each split point, so there is at most one row per split.
        joined_df = null_safe_join(
            partial_seqs.frame, broadcast(carry_df), [*group_keys, _SLICE_COL], "left"
        )
        combined_df = joined_df.withColumns(
            {name: combine_func(name, carry_cols[name]) for name in exprs}
        )
        return replace(self, frame=combined_df.drop(*carry_cols.values()))


def sequences(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    reach: int = 0,
    counting: Column | None = None,
    cut_inside: str | None = None,
    break_ties: bool = False,
) -> Sequences:
    """Organize rows into ordered sequences, splitting any that are too long for one task.

    Unless the input is small, this triggers a Spark job to sample the key and order columns.

    Args:
        keys: Columns that identify a sequence. Null is treated as a regular key value.
        order_by: Columns to sort each sequence by, ascending with nulls first.
        reach: Minimum number of overlap rows on each side of a split point.
        counting: If given, only rows that satisfy this condition count towards `reach`.
        cut_inside: If given, an order column that must be constant across a split's overlap rows.
        break_ties: Whether `order_by` can have ties. If so, tied rows are ordered by a hash of
            their content, so that the result does not depend on input partitioning.

    Raises:
        NoSplitPointError: If `counting` excludes every row in a very long run.
    """
    if break_ties:
        df = df.withColumn(_TIE_BREAK_COL, xxhash64("*"))
        order_by = [*order_by, _TIE_BREAK_COL]
    seqs = Sequences(df, tuple(keys), tuple(order_by))
    if not should_check_for_skew(df):
        return seqs
    split_points = _choose_split_points(
        seqs, reach, lit(True) if counting is None else counting, cut_inside
    )
    return _split_sequences(seqs, split_points) if split_points else seqs


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(first: str, second: str) -> Column:
    return zeroifnull(first) + zeroifnull(second)


def _choose_split_points(
    seqs: Sequences, reach: int, counting: Column, cut_inside: str | None
) -> list[Row]:
    """Sample row positions and choose one split point per `spacing` samples in each sequence.

    The sample is downsampled to yield a few split points per shuffle partition, so their number
    scales with the cluster rather than the data, and larger inputs get larger slices. Samples are
    range-partitioned so that even those of a single key are spread across tasks.
    """
    spark = seqs.frame.sparkSession
    slice_rows = get_min_slice_rows(spark)
    max_splits = _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    spacing = max(min(slice_rows, _SAMPLES_PER_SLICE), 3 * reach, 1)
    positions_df = seqs.frame.select(
        *seqs.keys, *seqs.order, counting.alias(_IS_COUNTED_COL)
    )
    sample_df = positions_df.sample(
        spacing / max(slice_rows, spacing), seed=0
    ).persist()
    try:
        num_sampled, num_counted = sample_df.agg(
            count("*"), count_if(_IS_COUNTED_COL)
        ).first()
        if num_sampled < 2 * spacing:
            return []
        fraction = min(max_splits * spacing / num_sampled, 1.0)
        downsampled_df = sample_df.sample(fraction, seed=2**20).distinct()
        num_ranges = math.ceil(num_sampled * fraction / (_CUTS_PER_RANGE * spacing))
        partitioned_df = downsampled_df.repartitionByRange(
            num_ranges, *seqs.keys, *seqs.order
        )
        samples = replace(
            seqs, frame=partitioned_df.withColumn(_RANGE_COL, spark_partition_id())
        )
        max_gap = _MAX_SLICES_WITHOUT_SPLIT * spacing
        if (num_sampled - num_counted) * fraction > max_gap and _max_sample_gap(
            samples
        ) > max_gap:
            raise NoSplitPointError
        splits_df = _select_splits_from_samples(
            samples.where(col(_IS_COUNTED_COL)), spacing, reach, cut_inside
        )
        return (
            splits_df.orderBy("marks")
            .limit(2 * max_splits)
            .select("key_hash", "marks_json")
            .collect()
        )
    finally:
        sample_df.unpersist()


def _max_sample_gap(samples: Sequences) -> int:
    """Return the largest gap, in samples, between counted samples within a range partition."""
    numbered_seqs = samples.with_columns(
        {"_gap": count_if(_IS_COUNTED_COL).over(samples.window(_RANGE_COL))}
    )
    gaps_df = numbered_seqs.frame.groupBy(*samples.keys, _RANGE_COL, "_gap").count()
    return gaps_df.agg(F.max("count")).first()[0]


def _select_splits_from_samples(
    samples: Sequences, spacing: int, reach: int, cut_inside: str | None
) -> DataFrame:
    """Select one split per `spacing` samples, as three boundaries: overlap start, split, overlap end.

    Samples are actual rows, so an offset of `reach` samples spans at least `reach` rows.
    """
    position = struct(*samples.keys, *samples.order)
    window = samples.window(_RANGE_COL)
    sample_index = col("_number")
    start = col("_start")
    end = col("_end")
    is_candidate = (
        (sample_index >= spacing)
        & (sample_index % spacing < spacing - 2 * reach)
        & end.isNotNull()
    )
    if cut_inside:
        is_candidate &= start[cut_inside] == end[cut_inside]
    candidates = samples.with_columns(
        {
            "_number": row_number().over(window) - 1,
            "_start": lag(position, reach).over(window),
            "_end": lead(position, reach).over(window),
        }
    ).where(is_candidate)
    return (
        candidates.frame.groupBy(
            *samples.keys, _RANGE_COL, floor(sample_index / spacing)
        )
        .agg(F.min(array(start, position, end)).alias("marks"))
        .withColumn("key_hash", xxhash64(*samples.keys))
        .withColumn(
            "marks_json",
            transform(
                "marks", lambda boundary: to_json(boundary, _LOSSLESS_JSON_OPTIONS)
            ),
        )
    )


def _split_sequences(seqs: Sequences, split_points: Sequence[Row]) -> Sequences:
    """Assign each row to a slice, and copy rows near a split point to the adjacent slice."""
    boundary_count_df = _add_boundary_count(
        seqs.frame,
        [*seqs.keys, *seqs.order],
        [boundary for split in split_points for boundary in split.marks_json],
        xxhash64(*seqs.keys).isin(sorted({split.key_hash for split in split_points})),
    )

    # Each split has three boundaries. From the first, rows are also copied to the next slice. From
    # the second, that slice owns them. From the third, they are no longer copied to the previous one.
    first_slice, owner_slice, last_slice = (
        F.expr(f"int(({_BOUNDARY_COUNT_COL} + {offset}) div 3)") for offset in range(3)
    )
    slice_ids = coalesce(
        sequence(first_slice, last_slice), array(lit(_UNSPLIT_SLICE_ID))
    )
    sliced_df = (
        boundary_count_df.withColumn(_SLICE_COL, explode(slice_ids))
        .withColumn(
            _IS_OVERLAP_COL,
            col(_SLICE_COL) != coalesce(owner_slice, lit(_UNSPLIT_SLICE_ID)),
        )
        .drop(_BOUNDARY_COUNT_COL)
    )
    # Repartition explicitly, or Spark would skip the shuffle for input already partitioned by key.
    return replace(
        seqs, frame=sliced_df.repartition(*seqs.keys, _SLICE_COL), is_sliced=True
    )


def _add_boundary_count(
    df: DataFrame,
    position_cols: Sequence[str],
    boundaries: Sequence[str],
    is_split_key: Column,
) -> DataFrame:
    """Add the number of sorted boundaries at or before each row, or null unless `is_split_key`.

    This is a binary search that determines one bit of the count per step. Unrolling it enables
    code generation, which is several times faster than a loop in a higher-order function.
    """
    boundaries_type = ArrayType(df.select(*position_cols).schema)
    boundary_count = col(_BOUNDARY_COUNT_COL)
    df = df.withColumn(_BOUNDARY_COUNT_COL, when(is_split_key, 0))
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        pivot = get(
            from_json(lit(f"[{pivots}]"), boundaries_type, _LOSSLESS_JSON_OPTIONS),
            boundary_count,
        )
        is_at_or_after_pivot = when(pivot <= struct(*position_cols), 1).otherwise(0)
        df = df.withColumn(
            _BOUNDARY_COUNT_COL, 2 * boundary_count + is_at_or_after_pivot
        )
    return df
