"""Hamming-distance similarity join on 64-bit fingerprints, using the anchor-points algorithm.

Anchors are the codewords of a covering code, so every word has a nearest ("home") anchor within the
covering radius. Each word also probes ("visits") all anchors within that radius plus the threshold,
which is guaranteed to include the home anchor of every word within the threshold (Afrati et al.,
"Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", ICDT 2014).

A single code over all 64 bits would need thousands of probes. Instead, fingerprints are split into
segments, the threshold is divided among them, and each segment is covered by a Hamming code. For
example, fingerprints at distance 4 differ in at most 1 of their first 31 bits or in at most 2 of
the next 31. This takes about 170 probes among 2**27 anchors, and only 1 in 400,000 unrelated pairs
is compared.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, when

from downfield.llm.components import EDGE_SCHEMA, spanning_edges
from downfield.llm.packs import (
    PACK_SCHEMA,
    is_run_start,
    pack_records,
    build_records,
    mix_hash64,
    unpack_records,
)
from downfield.llm.tables import hash_bucket, explode_range, num_chunks, staged
from downfield.llm.workers import slice_batches
from downfield.runtime.sizing import get_shuffle_partitions

COVERING_RADIUS = 1

_PROBE_DTYPE = np.dtype([("anchor", np.uint64), ("fingerprint", np.uint64)])
_MAX_PROBES_IN_MEMORY = 1 << 20
_MAX_COMPARISONS_IN_MEMORY = 1 << 19


class HammingCode:
    """Perfect binary code of length 2**order - 1 with covering radius 1."""

    def __init__(self, order: int):
        if not 2 <= order <= 6:
            raise ValueError(f"The order of the code must be from 2 to 6, not {order}")
        self.length = 2**order - 1
        self._parity_masks = [
            sum(1 << bit for bit in range(self.length) if (bit + 1) >> check & 1)
            for check in range(order)
        ]

    def syndromes(self, words: np.ndarray) -> np.ndarray:
        """Return each word's syndrome: the 1-based position of the error bit, 0 for a codeword."""
        parities = (
            np.bitwise_count(words & np.uint64(mask)) & 1 for mask in self._parity_masks
        )
        return sum(parity << check for check, parity in enumerate(parities))

    def nearest(self, words: np.ndarray) -> np.ndarray:
        """Return the unique codeword within the covering radius of each word."""
        return words ^ (np.uint64(1) << self.syndromes(words) >> 1)

    def corrections(self, radius: int) -> list[np.ndarray]:
        """Return, per syndrome, all XOR masks of up to `radius` bits that produce a codeword."""
        bits = [1 << bit for bit in range(self.length)]
        bit_combinations = (
            itertools.combinations(bits, count) for count in range(radius + 1)
        )
        flip_masks = np.fromiter(
            map(sum, itertools.chain(*bit_combinations)), np.uint64
        )
        syndromes = self.syndromes(flip_masks)
        return [
            flip_masks[syndromes == syndrome] for syndrome in range(self.length + 1)
        ]


class CoveringCode:
    """Maps fingerprints to their home anchors and to the anchors they probe."""

    def __init__(self, max_distance: int, code_order: int):
        if max_distance < 0:
            raise ValueError("The distance must not be negative")
        self._code = HammingCode(code_order)
        num_segments = 64 // self._code.length
        # Pigeonhole principle: exceeding every segment's threshold requires at least
        # max_distance + 1 differing bits.
        thresholds = [
            (max_distance + 1 + segment) // num_segments - 1
            for segment in range(num_segments)
        ]
        self._corrections = {
            segment: self._code.corrections(COVERING_RADIUS + threshold)
            for segment, threshold in enumerate(thresholds)
            if threshold >= 0
        }
        self.homes_each = len(self._corrections)
        self.visits_each = sum(
            max(map(len, masks)) for masks in self._corrections.values()
        )

    def homes(self, fingerprints: np.ndarray) -> np.ndarray:
        """Pair each fingerprint with its nearest anchor in every segment."""
        return np.concatenate(
            [
                build_records(
                    _PROBE_DTYPE, self._code.nearest(words) | segment_tag, fingerprints
                )
                for words, segment_tag, _ in self._segments(fingerprints)
            ]
        )

    def visits(self, fingerprints: np.ndarray) -> np.ndarray:
        """Pair each fingerprint with all anchors within the covering radius plus the threshold."""
        probes = []
        for words, segment_tag, corrections in self._segments(fingerprints):
            syndromes = self._code.syndromes(words)
            for syndrome, flip_masks in enumerate(corrections):
                has_syndrome = syndromes == syndrome
                anchors = (words[has_syndrome, None] ^ flip_masks).ravel() | segment_tag
                probes.append(
                    build_records(
                        _PROBE_DTYPE,
                        anchors,
                        fingerprints[has_syndrome].repeat(len(flip_masks)),
                    )
                )
        return np.concatenate(probes)

    def _segments(self, fingerprints: np.ndarray) -> Iterator[tuple]:
        length = self._code.length
        for segment, corrections in self._corrections.items():
            words = (fingerprints >> segment * length) & np.uint64(2**length - 1)
            yield words, np.uint64(segment << length), corrections


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    code_order: int = 5,
    probes_per_bucket: int = 200_000,
) -> DataFrame:
    """Return edges that connect fingerprints within `max_distance` bits, directly or transitively.

    The result has `EDGE_SCHEMA`. The `fingerprint` column is deduplicated before the search, and
    anchors are hashed into buckets of about `probes_per_bucket` probes. Skewed buckets with more
    than twice the target size are split into tiles to bound the work per task. Each tile emits a
    spanning forest instead of all matching pairs.
    """
    covering_code = CoveringCode(max_distance, code_order)
    num_partitions = get_shuffle_partitions(fingerprints_df.sparkSession)
    # Use a fixed partition count because each small row is about to fan out into many records.
    distinct_df = staged(
        fingerprints_df.select("fingerprint").distinct().repartition(num_partitions)
    )
    num_buckets = max(
        num_chunks(distinct_df.count() * covering_code.visits_each, probes_per_bucket),
        num_partitions,
    )

    def replicate_to_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            batches, 8 * _MAX_PROBES_IN_MEMORY // covering_code.visits_each
        ):
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for is_home, records in (
                (True, covering_code.homes(values)),
                (False, covering_code.visits(values)),
            ):
                packed = pack_records(
                    records, mix_hash64(records["anchor"]) % num_buckets
                )
                yield packed.append_column(
                    "at_home", pa.repeat(is_home, packed.num_rows)
                )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        homes = unpack_records(tile.filter(tile["at_home"]), _PROBE_DTYPE)
        probes = unpack_records(tile.filter(pc.invert(tile["at_home"])), _PROBE_DTYPE)
        return spanning_edges(_find_near_pairs(homes, probes, max_distance))

    packed_df = distinct_df.mapInArrow(
        replicate_to_anchors, f"{PACK_SCHEMA}, at_home boolean"
    )
    probes_per_tile = 2 * probes_per_bucket
    homes_per_tile = num_chunks(
        probes_per_tile * covering_code.homes_each, covering_code.visits_each
    )
    tiled_df = _tile_skewed_cells(packed_df, homes_per_tile, probes_per_tile)
    return tiled_df.groupBy("bucket", "home_part", "visit_part").applyInArrow(
        find_tile_edges, EDGE_SCHEMA
    )


def _tile_skewed_cells(
    packed_df: DataFrame, homes_per_tile: int, probes_per_tile: int
) -> DataFrame:
    """Salt both sides of skewed buckets, replicating each row to every salt of the other side."""
    is_home = col("at_home")
    num_records = col("records")
    skewed_df = (
        packed_df.groupBy("bucket")
        .agg(
            ceil(F.sum(when(is_home, num_records)) / homes_per_tile).alias(
                "home_parts"
            ),
            ceil(F.sum(when(~is_home, num_records)) / probes_per_tile).alias(
                "visit_parts"
            ),
        )
        .where(greatest("home_parts", "visit_parts") > 1)
    )
    salt_counts_df = packed_df.join(staged(skewed_df), "bucket", "left").fillna(
        1, ["home_parts", "visit_parts"]
    )

    def select_by_side(home_col: str, probe_col: str) -> Column:
        return when(is_home, col(home_col)).otherwise(col(probe_col))

    return salt_counts_df.select(
        *packed_df.columns,
        hash_bucket("pack", among=select_by_side("home_parts", "visit_parts")).alias(
            "own"
        ),
        explode_range(select_by_side("visit_parts", "home_parts")).alias("other"),
    ).select(
        *packed_df.columns,
        select_by_side("own", "other").alias("home_part"),
        select_by_side("other", "own").alias("visit_part"),
    )


def _find_near_pairs(
    homes: np.ndarray, probes: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Sort-merge join homes and probes on anchor, yielding pairs within `max_distance` bits."""
    homes, probes = (side[np.argsort(side["anchor"])] for side in (homes, probes))
    anchors = homes["anchor"][is_run_start(homes["anchor"])]
    bounds = (
        np.searchsorted(side["anchor"], anchors, boundary).tolist()
        for side in (homes, probes)
        for boundary in ("left", "right")
    )
    home_fingerprints = homes["fingerprint"].copy()
    probe_fingerprints = probes["fingerprint"].copy()
    for home_start, home_end, probe_start, probe_end in zip(*bounds):
        home_group = home_fingerprints[home_start:home_end]
        if (
            len(home_group) == probe_end - probe_start == 1
            and home_group[0] == probe_fingerprints[probe_start]
        ):
            continue
        chunk_size = num_chunks(_MAX_COMPARISONS_IN_MEMORY, len(home_group))
        for start in range(probe_start, probe_end, chunk_size):
            probe_chunk = probe_fingerprints[start : min(start + chunk_size, probe_end)]
            home_idx, probe_idx = np.nonzero(
                np.bitwise_count(home_group[:, None] ^ probe_chunk) <= max_distance
            )
            yield np.column_stack([home_group[home_idx], probe_chunk[probe_idx]]).view(
                np.int64
            )
