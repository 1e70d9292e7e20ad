"""Helpers for running Python UDFs on executors in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import downfield

Data = TypeVar("Data")
Tool = TypeVar("Tool")

SLICE_BYTES = 4 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(downfield)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one.

    Spark defaults to 64 MB batches, and each task holds several copies in off-heap memory.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, SLICE_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_bytes`. An oversized row gets its own slice."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            midpoint = batch.num_rows // 2
            yield from slice_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
        elif batch.num_rows:
            yield batch


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the batches as a tuple of Python values."""
    for batch in slice_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples of Python values to an Arrow record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), pa.struct(schema)))


def apply_batch_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply `func` as a vectorized UDF that takes one Arrow array per column and returns one."""
    configure_arrow_batch_size(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(map(pa.RecordBatch.from_struct_array, batches)):
            yield func(*batch.columns)

    apply.__name__ = func.__name__
    input_cols = (
        col(column) if isinstance(column, str) else column for column in columns
    )
    args_struct = struct(
        *(column.alias(f"_{i}") for i, column in enumerate(input_cols))
    )
    # Mark as nondeterministic, or the optimizer duplicates the call in every filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(args_struct)


def apply_row_udf(
    func: Callable[..., object], return_type: str, *columns: Column | str
) -> Column:
    """Like `apply_batch_udf`, but call `func` on each row's Python values. Transfer uses Arrow."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    apply.__name__ = func.__name__
    return apply_batch_udf(apply, return_type, *columns)


def broadcast_factory(
    spark: SparkSession, build: Callable[[Data], Tool], data: Data
) -> Callable[[], Tool]:
    """Broadcast plain, bounded-size data and return a getter caching `build(data)` per worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Tool:
        # Python workers reuse a broadcast value across tasks, so it can serve as a cache.
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = build(cache["data"])
        return cache["tool"]

    return get_or_build
