"""Find candidate duplicate passages using only hashes of sliding word windows.

A window is a duplicate if its hash also occurs at an earlier position, its source. Consecutive
duplicates with consecutive sources are merged into one candidate passage. This stage does not
shuffle or compare the text itself.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from downfield.llm.packs import (
    PACK_SCHEMA,
    rebatch_arrays,
    is_run_start,
    pack_records,
    build_records,
    mix_hash64,
    unpack_records,
)
from downfield.llm.tables import num_chunks
from downfield.llm.workers import slice_batches
from downfield.runtime.sizing import get_shuffle_partitions

CANDIDATE_SCHEMA = "doc bigint, start int, source bigint, source_start int, words int"

_WINDOW_DTYPE = np.dtype([("hash", np.uint64), ("doc", np.int64), ("start", np.int32)])
_DUPLICATE_DTYPE = np.dtype(
    [
        ("doc", np.int64),
        ("start", np.int32),
        ("source", np.int64),
        ("source_start", np.int32),
    ]
)

# The top 48 bits distinguish windows within a bucket. A rare collision only adds a false positive.
_OMITTED_HASH_BITS = 16
_MAX_WINDOWS_IN_MEMORY = 1_500_000
_MAX_UNSALTED_REPEATS = 4
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_candidate_passages(
    texts_df: DataFrame,
    window_size: int,
    section_size: int,
    bucket_bytes: int = 4 << 20,
) -> DataFrame:
    """Return `CANDIDATE_SCHEMA` rows that together cover every duplicate window in `texts_df`.

    The input has columns `doc` and binary `text`. In both the duplicate and its source, all of a
    candidate's windows start within a single section of `section_size` words. Windows are
    hash-partitioned into one bucket per `bucket_bytes` of text.
    """
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0]
    num_buckets = max(
        num_chunks(total_bytes, bucket_bytes),
        get_shuffle_partitions(texts_df.sparkSession),
    )

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            windows = _salt_frequent_windows(
                _hash_windows(batch, window_size), salt=batch["doc"][0].as_py()
            )
            bucket_ids = mix_hash64(windows["hash"]) % num_buckets
            windows["hash"] >>= _OMITTED_HASH_BITS
            yield pack_records(windows, bucket_ids)

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_occurrences = np.empty(0, _WINDOW_DTYPE)
        window_arrays = (
            unpack_records(packs, _WINDOW_DTYPE) for packs in slice_batches(batches)
        )
        for windows in rebatch_arrays(window_arrays, _MAX_WINDOWS_IN_MEMORY):
            first_occurrences, duplicates = _split_duplicate_windows(
                np.concatenate([first_occurrences, windows])
            )
            section_keys = mix_hash64(duplicates["doc"]) + (
                duplicates["start"] // section_size
            ).astype(np.uint64)
            yield pack_records(duplicates, section_keys % num_buckets)

    def merge_duplicates(packs: pa.Table) -> pa.Table:
        return _merge_consecutive_duplicates(
            unpack_records(packs, _DUPLICATE_DTYPE), window_size, section_size
        )

    # Salting depends on which rows are hashed together, so a retried task must see the same order.
    return (
        texts_df.sortWithinPartitions("doc", "text")
        .mapInArrow(hash_windows, PACK_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(find_duplicates, PACK_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(merge_duplicates, CANDIDATE_SCHEMA)
    )


def _hash_windows(batch: pa.RecordBatch, window_size: int) -> np.ndarray:
    """Return the rolling hash and position of every window in the batch."""
    hashes_by_doc = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
        for text in batch["text"].to_pylist()
    ]
    word_counts = np.array([len(doc_hashes) for doc_hashes in hashes_by_doc])
    word_hashes = np.concatenate([*hashes_by_doc, np.zeros(window_size, np.uint64)])
    rolling_hashes = np.zeros(word_counts.sum(), np.uint64)
    for offset in range(window_size):
        rolling_hashes *= _ROLLING_HASH_MULTIPLIER
        rolling_hashes += word_hashes[offset : offset + len(rolling_hashes)]
    starts = np.arange(len(rolling_hashes)) - (
        word_counts.cumsum() - word_counts
    ).repeat(word_counts)
    in_bounds = starts + window_size <= word_counts.repeat(word_counts)
    doc_ids = batch["doc"].to_numpy().repeat(word_counts)
    return build_records(
        _WINDOW_DTYPE, rolling_hashes[in_bounds], doc_ids[in_bounds], starts[in_bounds]
    )


def _salt_frequent_windows(windows: np.ndarray, salt: int) -> np.ndarray:
    """Salt hashes that are frequent in this batch to reduce skew. Input must be in position order.

    Occurrences within the batch match each other on the salted hash. The first is also emitted
    unsalted so that it can match the rest of the corpus.
    """
    hashes = windows["hash"]
    frequent_indices = _frequent_hash_indices(hashes, _MAX_UNSALTED_REPEATS)
    _, first_indices = np.unique(hashes[frequent_indices], return_index=True)
    representatives = windows[frequent_indices[first_indices]]
    hashes[frequent_indices] = mix_hash64(hashes[frequent_indices], salt)
    return np.concatenate([windows, representatives])


def _frequent_hash_indices(hashes: np.ndarray, threshold: int) -> np.ndarray:
    """Return the sorted indices of hashes that occur more than `threshold` times."""
    hashes = np.ascontiguousarray(hashes)
    order = np.argsort(hashes)
    counts = np.diff(np.flatnonzero(is_run_start(hashes[order])), append=len(order))
    return np.sort(order[counts.repeat(counts) > threshold])


def _split_duplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first window for each hash and a duplicate record for every later occurrence."""
    repeated_indices = _frequent_hash_indices(windows["hash"], 1)
    repeated = windows[repeated_indices]
    repeated = repeated[
        np.lexsort([repeated["start"], repeated["doc"], repeated["hash"]])
    ]
    repeated = repeated[
        is_run_start(repeated["hash"], repeated["doc"], repeated["start"])
    ]

    indices = np.arange(len(repeated))
    is_first = is_run_start(repeated["hash"])
    first_indices = np.maximum.accumulate(np.where(is_first, indices, 0))
    # Within a document, use the previous occurrence as the source so periodic text forms one passage.
    source_indices = np.where(
        is_run_start(repeated["hash"], repeated["doc"]), first_indices, indices - 1
    )
    later = repeated[~is_first]
    earlier = repeated[source_indices[~is_first]]
    duplicates = build_records(
        _DUPLICATE_DTYPE, later["doc"], later["start"], earlier["doc"], earlier["start"]
    )
    return (
        np.concatenate([np.delete(windows, repeated_indices), repeated[is_first]]),
        duplicates,
    )


def _merge_consecutive_duplicates(
    duplicates: np.ndarray, window_size: int, section_size: int
) -> pa.Table:
    """Merge duplicate windows that are consecutive in both the document and its source."""
    duplicates = duplicates[
        np.lexsort([duplicates["start"], duplicates["source"], duplicates["doc"]])
    ]
    indices = np.arange(len(duplicates))
    run_keys = (
        (duplicates[field] - indices, duplicates[field] // section_size)
        for field in ("start", "source_start")
    )
    run_starts = np.flatnonzero(
        is_run_start(
            duplicates["doc"], duplicates["source"], *itertools.chain(*run_keys)
        )
    )
    word_counts = np.diff(run_starts, append=len(duplicates)) + window_size - 1
    position_columns = {
        name: duplicates[name][run_starts] for name in _DUPLICATE_DTYPE.names
    }
    return pa.table({**position_columns, "words": word_counts.astype(np.int32)})
