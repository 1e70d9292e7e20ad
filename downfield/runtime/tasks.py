"""Helpers for running NumPy code on executors and merging the fixed-size summaries it returns."""

import functools
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id

import downfield
from downfield.columns import quoted

Summary = TypeVar("Summary")

# Maximum number of summaries collected to the driver; any more are merged on the executors first.
_FAN_IN = 64
_SERIALIZED_SUMMARY_SCHEMA = "summary binary"

# Pickle functions by value so the executors do not need this package installed.
cloudpickle.register_pickle_by_value(downfield)


def to_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert the given Arrow columns to a NumPy matrix of doubles."""
    return np.array([batch.column(name).to_numpy() for name in columns], dtype=float).T


def to_vector_column(columns: Sequence[str]) -> Column:
    """Pack columns into one array of doubles, which is faster to transfer to Python."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in columns)})")


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column created by `to_vector_column` to a NumPy matrix."""
    return np.array(
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), width), order="F"
    )


def tree_aggregate(
    df: DataFrame,
    summarize_partition: Callable[[Iterator[pa.RecordBatch]], Iterable[Summary]],
    merge: Callable[[Summary, Summary], Summary],
    num_partitions: int | None = None,
) -> Summary | None:
    """Summarize each partition and tree-reduce the summaries; return None if there are none.

    `summarize_partition` maps the batches of one partition to any number of summaries, which must
    be plain data such as dictionaries of arrays. If `num_partitions` is given and at most
    `_FAN_IN`, the intermediate merge stage is skipped.
    """

    def merge_and_serialize(summaries: Iterable[Summary]) -> Iterator[pa.RecordBatch]:
        merged = _merge_summaries(summaries, merge)
        if merged is not None:
            yield pa.record_batch({"summary": [pickle.dumps(merged)]})

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[Summary]:
        return (
            pickle.loads(payload)
            for batch in batches
            for payload in batch.column(0).to_pylist()
        )

    partials_df = df.mapInArrow(
        lambda batches: merge_and_serialize(summarize_partition(batches)),
        _SERIALIZED_SUMMARY_SCHEMA,
    )
    if num_partitions is None or num_partitions > _FAN_IN:
        bucketed_df = partials_df.withColumn("branch", spark_partition_id() % _FAN_IN)
        partials_df = bucketed_df.repartition("branch").mapInArrow(
            lambda batches: merge_and_serialize(deserialize(batches)),
            _SERIALIZED_SUMMARY_SCHEMA,
        )
    return _merge_summaries(
        (pickle.loads(row.summary) for row in partials_df.collect()), merge
    )


def _merge_summaries(
    summaries: Iterable[Summary], merge: Callable[[Summary, Summary], Summary]
) -> Summary | None:
    iterator = iter(summaries)
    return functools.reduce(merge, iterator, next(iterator, None))
