"""Pack large numbers of small records into one compressed blob per destination shuffle bucket.

Each record is only about ten bytes, and shuffling it as a Spark row would cost several times that.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

PACK_SCHEMA = "bucket bigint, records bigint, pack binary"


def mix_hash64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Map 64-bit integers bijectively to pseudorandom unsigned 64-bit integers."""
    # The increment, shifts and multipliers of the SplitMix64 generator.
    mixed = values.astype(np.uint64) + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> shift)) * np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def build_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array of the given dtype from one array per field."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def is_run_start(*fields: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous in any field."""
    mask = np.zeros(len(fields[0]), bool)
    mask[:1] = True
    for values in fields:
        mask[1:] |= values[1:] != values[:-1]
    return mask


def pack_records(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Compress records into one `PACK_SCHEMA` row per non-empty bucket."""
    downcast_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(downcast_ids, kind="stable")
    starts = np.flatnonzero(is_run_start(downcast_ids[order]))
    counts = np.diff(starts, append=len(order))
    record_bytes = (
        records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    )
    # Transpose to group bytes by position, so that positions that rarely vary compress very well.
    compress = zstandard.ZstdCompressor(level=1).compress
    packs = [
        compress(record_bytes[start : start + count].T.tobytes())
        for start, count in zip(starts, counts)
    ]
    return pa.record_batch(
        {
            "bucket": downcast_ids[order[starts]].astype(np.int64),
            "records": counts,
            "pack": pa.array(packs, pa.binary()),
        }
    )


def unpack_records(packs: pa.RecordBatch | pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress `PACK_SCHEMA` rows into a single structured array."""
    counts = packs["records"].to_numpy()
    record_bytes = np.empty((counts.sum(), dtype.itemsize), np.uint8)
    decompress = zstandard.ZstdDecompressor().decompress
    for end, count, data in zip(counts.cumsum(), counts, packs["pack"].to_pylist()):
        record_bytes[end - count : end] = (
            np.frombuffer(decompress(data), np.uint8).reshape(-1, count).T
        )
    return record_bytes.view(dtype).ravel()


def rebatch_arrays(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into batches of at least `size` rows; the last may be smaller."""
    buffer, num_rows = [], 0
    for array in arrays:
        buffer.append(array)
        num_rows += len(array)
        if num_rows >= size:
            batch = np.concatenate(buffer)
            buffer = []
            num_rows = 0
            yield batch
    if num_rows:
        batch, buffer = np.concatenate(buffer), []
        yield batch
