"""Bin-pack documents into shards that are balanced by bytes, tokens and row count.

Each document group is a vector of these three loads, as fractions of the corpus totals. Groups are
assigned greedily to the shard whose residual capacity has the highest dot product with that vector
(Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). Bytes are the hard constraint: only
shards with enough free bytes are eligible or, if there are none, the one with the most free bytes.

The heuristic is sequential, so it runs in two phases. The few heavy groups are assigned first. The
rest are hash-partitioned into lanes, each packed into its own share of the remaining capacity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    when,
    xxhash64,
)

from downfield.columns import keep
from downfield.llm.tables import hash_bucket, num_chunks, staged, with_prefix_sum
from downfield.llm.words import utf8_bytes, word_count
from downfield.runtime.tasks import to_matrix

_LOAD_COLUMNS = ("size", "tokens", "rows")
_ASSIGNMENT_SCHEMA = "group bigint, shard int"

# A heavy group exceeds this share of at least one load, so there are fewer than 100,000 of them.
_MIN_HEAVY_SHARE = 2**-15
_LARGE_GROUP_SHARE = 0.05
_SWEEP_GROUPS_PER_SHARD = 6


@dataclass(frozen=True)
class Packing:
    """Sharding settings: the number of `shards` and the number of groups per lane (hash bucket).

    By default a group is never split, even if it exceeds a shard's capacity. With
    `split_oversized`, a group larger than the target shard size in bytes is distributed by row id.
    Every group is scored against every shard, which scales to a few thousand shards.
    """

    shards: int
    lane_groups: int = 2048
    split_oversized: bool = False

    def __post_init__(self):
        if self.shards < 1:
            raise ValueError("There must be at least one shard")

    def lanes_for(self, num_groups: int) -> int:
        """Return the lane count. Each lane needs many groups per shard to balance the load."""
        return num_chunks(num_groups, max(self.lane_groups, 32 * self.shards))


def add_sharding_columns(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns that `assign_shards` requires: `group` (a text hash), `size` and `tokens`.

    `size` is the text's byte length plus 1 for a separator; `tokens` is approximated by word count.
    """
    return documents.withColumns(
        {
            "group": xxhash64(utf8_bytes(text)),
            "size": octet_length(utf8_bytes(text)).cast("bigint") + 1,
            "tokens": word_count(text),
        }
    )


def assign_shards(df: DataFrame, config: Packing, doc_id: str = "doc_id") -> DataFrame:
    """Assign each row a `shard` and a contiguous, 0-based `slot` in it, ordered by group and id.

    Requires integer columns `group`, `size` and `tokens`; nulls are treated as 0. Duplicate rows
    and rows with a null id each get a slot. All columns are carried through, so drop unused ones.
    """
    coalesced_cols = {
        name: coalesce(name, lit(0)).cast("bigint")
        for name in ("group", *_LOAD_COLUMNS[:2])
    }
    input_df = staged(df.drop("shard", "slot").withColumns(coalesced_cols))
    if config.split_oversized:
        input_df = _split_oversized_groups(input_df, config.shards, doc_id)
    load_aggs = (F.sum("size"), F.sum("tokens"), count("*"))
    groups_df = staged(
        input_df.groupBy("group").agg(*load_aggs).toDF("group", *_LOAD_COLUMNS)
    )
    assigned_df = input_df.join(staged(_assign_groups(groups_df, config)), "group")
    indexed_df = with_prefix_sum(
        assigned_df, "slot", lit(1), ["shard"], ["group", doc_id]
    )
    return keep(indexed_df, [*input_df.columns, "shard", "slot"])


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, with one `shard=N` partition per shard.

    A large shard spans multiple part files. Reading them in filename order gives slot order.
    """
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(str(path))


def _split_oversized_groups(df: DataFrame, num_shards: int, doc_id: str) -> DataFrame:
    """Salt oversized groups by row id. They are fewer than the shards, so safe to collect."""
    capacity = (df.agg(F.sum("size")).first()[0] or 0) / num_shards
    sizes_df = df.groupBy("group").agg(F.sum("size").alias("size"))
    oversized_groups = [
        group for group, _ in sizes_df.where(col("size") > capacity).collect()
    ]
    group = col("group")
    salted_group = when(
        group.isin(oversized_groups), xxhash64(group, doc_id)
    ).otherwise(group)
    return df.withColumn("group", salted_group)


def _assign_groups(groups_df: DataFrame, config: Packing) -> DataFrame:
    num_groups, *totals = groups_df.agg(count("*"), *map(F.sum, _LOAD_COLUMNS)).first()
    normalized_df = groups_df.withColumns(
        {name: col(name) / (total or 1) for name, total in zip(_LOAD_COLUMNS, totals)}
    )
    num_lanes = config.lanes_for(num_groups)
    is_heavy = greatest(*_LOAD_COLUMNS) > max(
        0.25 / (num_lanes * config.shards), _MIN_HEAVY_SHARE
    )

    capacity = np.full((config.shards, len(_LOAD_COLUMNS)), 1 / config.shards)
    heavy_assignments, residual = _bin_pack_groups(
        normalized_df.where(is_heavy).toArrow(), capacity
    )
    load_shares = _balanced_load_shares(residual)

    def pack_lane(lane: pa.Table) -> pa.Table:
        return _bin_pack_groups(
            lane,
            load_shares * to_matrix(lane.sort_by("group"), _LOAD_COLUMNS).sum(axis=0),
        )[0]

    light_df = normalized_df.where(~is_heavy).withColumn(
        "lane", hash_bucket("group", among=num_lanes)
    )
    light_assignments_df = light_df.groupBy("lane").applyInArrow(
        pack_lane, _ASSIGNMENT_SCHEMA
    )
    return light_assignments_df.unionByName(
        groups_df.sparkSession.createDataFrame(heavy_assignments, _ASSIGNMENT_SCHEMA)
    )


def _bin_pack_groups(
    groups: pa.Table, capacity: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Return the group-to-shard assignments and the residual capacity."""
    groups = groups.sort_by("group")
    loads = to_matrix(groups, _LOAD_COLUMNS)
    residual = capacity.copy()
    shard_ids = np.empty(len(loads), np.int32)
    for i in _packing_order(loads[:, 0], len(capacity)):
        load, free_bytes = loads[i], residual[:, 0]
        fits = free_bytes >= min(load[0], free_bytes.max())
        shard_ids[i] = np.where(fits, (residual * load).sum(axis=1), -np.inf).argmax()
        residual[shard_ids[i]] -= load
    return pa.table({"group": groups["group"], "shard": shard_ids}), residual


def _packing_order(sizes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return group indices: large groups first, then the rest in short sweeps of descending size.

    With a single sweep, the smallest groups would all go to whichever shard has free bytes last.
    """
    largest_first = np.argsort(-sizes, kind="stable")
    is_large = sizes[largest_first] > _LARGE_GROUP_SHARE * sizes.sum() / num_shards
    sweep_ids = np.arange(len(sizes)) % num_chunks(
        len(sizes), _SWEEP_GROUPS_PER_SHARD * num_shards
    )
    return largest_first[np.argsort(np.where(is_large, 0, sweep_ids), kind="stable")]


def _balanced_load_shares(residual: np.ndarray) -> np.ndarray:
    """Return each shard's share of the remaining load, equalizing the shards not over capacity."""
    residual_desc = -np.sort(-residual, axis=0)
    shard_counts = np.arange(1, len(residual) + 1)[:, None]
    target_residual = (
        (residual_desc.cumsum(axis=0) - residual.sum(axis=0)) / shard_counts
    ).max(axis=0)
    available = np.maximum(residual - target_residual, np.finfo(float).tiny)
    return available / available.sum(axis=0)
