"""Bloom filter cascade for exact set membership over a known universe of keys.

Level 0 contains the member keys, level 1 the false positives of level 0, level 2 the member keys
that are false positives of level 1, and so on until a level has no false positives (Larisch et al.,
"CRLite", IEEE S&P 2017). A key is a member if it matches an odd number of consecutive levels,
starting at level 0.

Cascade size grows linearly with the number of members and only logarithmically with the universe.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    col,
    explode,
    lit,
)

from downfield.llm.packs import mix_hash64
from downfield.llm.tables import num_chunks, staged
from downfield.llm.workers import apply_batch_udf, broadcast_factory

_LATER_LEVEL_ERROR_RATE = 1 / 16


class CascadeTooLargeError(ValueError):
    """Raised when there are too many keys to build a cascade within the size limit."""


class _BloomLevel(NamedTuple):
    depth: int
    probes: int
    words: np.ndarray

    def passes(self, digests: np.ndarray) -> np.ndarray:
        is_match = np.ones(len(digests), bool)
        for word_idx, bit_mask in _probe_positions(
            digests, self.depth, self.probes, len(self.words)
        ):
            is_match &= (self.words[word_idx] & bit_mask) != 0
        return is_match


def _hash_keys(keys: pa.Array) -> np.ndarray:
    """Return a 128-bit hash of each key as two uint64 values."""
    encoded = keys.dictionary_encode()
    distinct_digests = b"".join(
        xxhash.xxh3_128_digest(key.encode()) for key in encoded.dictionary.tolist()
    )
    return np.frombuffer(distinct_digests, np.uint64).reshape(-1, 2)[
        encoded.indices.to_numpy()
    ]


def _probe_positions(
    digests: np.ndarray, depth: int, num_probes: int, num_words: int
) -> Iterator[tuple]:
    """Yield the word indices and bit masks for each hash probe of a level."""
    level_hash = mix_hash64(digests[:, 0], depth) ^ digests[:, 1]
    for probe in range(num_probes):
        probe_hash = mix_hash64(level_hash, probe)
        yield ((probe_hash >> 6) % num_words).astype(np.int64), np.uint64(
            1
        ) << probe_hash % 64


class BloomCascade:
    """A multi-level Bloom filter that is broadcast to the executors."""

    def __init__(self, spark: SparkSession, levels: list[_BloomLevel]):
        self.depth = len(levels)
        self.size_bytes = sum(level.words.nbytes for level in levels)
        level_tuples = list(map(tuple, levels))
        self._levels = broadcast_factory(
            spark,
            lambda payload: [_BloomLevel(*level) for level in payload],
            level_tuples,
        )

    @classmethod
    def build(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        max_bytes: int = 256 << 20,
        first_error_rate: float | None = None,
    ) -> "BloomCascade":
        """Build a cascade that is exact for every key in `members_df` and `universe_df`.

        Both inputs must have a single string column. Duplicate keys are allowed and nulls are
        ignored. The universe is filtered through level 0, so only the few matching keys are
        shuffled. By default, level 0 yields about as many false positives as there are members.

        Raises:
            CascadeTooLargeError: If the next level would exceed `max_bytes` in total. This is
                checked before the level is built.
        """
        spark = members_df.sparkSession
        members_df, universe_df = (
            df.toDF("key").dropna() for df in (members_df, universe_df)
        )
        level_keys_df = staged(members_df.distinct())
        num_keys = level_keys_df.count()
        if first_error_rate is None:
            universe_size = universe_df.agg(approx_count_distinct("key")).first()[0]
            first_error_rate = min(0.5, num_keys / max(universe_size, 1))

        levels = []
        candidates_df = universe_df
        error_rate = first_error_rate
        while num_keys:
            remaining_bytes = max_bytes - sum(level.words.nbytes for level in levels)
            levels.append(
                _build_level(
                    level_keys_df, num_keys, len(levels), error_rate, remaining_bytes
                )
            )
            matching_keys = cls(spark, levels[-1:]).listed(array("key"))
            matched_df = candidates_df.select(explode(matching_keys).alias("key"))
            false_positives_df = (
                _subtract_keys(matched_df, level_keys_df)
                if len(levels) == 1
                else matched_df
            )
            level_keys_df, candidates_df, error_rate = (
                staged(false_positives_df),
                level_keys_df,
                _LATER_LEVEL_ERROR_RATE,
            )
            num_keys = level_keys_df.count()
        return cls(spark, levels)

    def listed(self, keys: Column) -> Column:
        """Filter an array of keys to members. Keys outside the universe may be false positives."""
        get_levels = self._levels

        def probe_cascade(rows: pa.ListArray) -> pa.Array:
            flat_keys = rows.flatten()
            digests = _hash_keys(flat_keys.fill_null(""))
            candidate_indices = np.flatnonzero(flat_keys.is_valid())
            is_member = np.zeros(len(flat_keys), bool)
            for level in get_levels():
                candidate_indices = candidate_indices[
                    level.passes(digests[candidate_indices])
                ]
                is_member[candidate_indices] ^= True
            row_indices = pc.list_parent_indices(rows).to_numpy()[is_member]
            offsets = np.append(
                0, np.bincount(row_indices, minlength=len(rows)).cumsum()
            )
            return pa.ListArray.from_arrays(offsets, flat_keys.filter(is_member))

        return apply_batch_udf(probe_cascade, "array<string>", keys)


def _subtract_keys(keys_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the distinct keys not in `other_df`, combining duplicates before the shuffle."""
    tagged_dfs = [
        df.withColumn("is_other", lit(df is other_df)) for df in (keys_df, other_df)
    ]
    merged_df = (
        tagged_dfs[0]
        .union(tagged_dfs[1])
        .groupBy("key")
        .agg(F.max("is_other").alias("is_other"))
    )
    return merged_df.where(~col("is_other")).select("key")


def _build_level(
    keys_df: DataFrame,
    num_keys: int,
    depth: int,
    error_rate: float,
    remaining_bytes: int,
) -> _BloomLevel:
    """Build one Bloom filter on the executors, collecting only the aggregated 64-bit words."""
    num_probes = math.ceil(-math.log2(error_rate))
    num_words = num_chunks(num_keys * num_probes / math.log(2), 64)
    if 8 * num_words > remaining_bytes:
        raise CascadeTooLargeError(
            f"{num_keys} keys take {8 * num_words} bytes, and {remaining_bytes} are left"
        )

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word_idx, bit_mask in _probe_positions(
                _hash_keys(batch["key"]), depth, num_probes, num_words
            ):
                yield pa.record_batch(
                    {"word": word_idx, "bits": bit_mask.view(np.int64)}
                )

    bits_df = keys_df.mapInArrow(set_bits, "word bigint, bits bigint")
    nonzero_words = bits_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(num_words, np.uint64)
    words[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return _BloomLevel(depth, num_probes, words)
