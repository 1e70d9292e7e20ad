"""Exact top-k inner product search with block-max pruning.

The index groups documents with neighbouring ids into blocks. Each block stores the maximum and
minimum of each term, which bound its documents' scores, and a forward index for scoring them.
A query visits blocks by descending upper bound and stops at the first whose bound is below its
kth score (Mallia et al., "Faster Learned Sparse Retrieval with Block-Max Pruning", SIGIR 2024).
Pruning is more effective when neighbouring documents are similar, but never affects the result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, forall, transform
from pyspark.sql.pandas.types import from_arrow_schema

from downfield.llm.tables import hash_bucket, explode_range, num_chunks, staged
from downfield.llm.workers import rows_to_batch
from downfield.operators.ranking import top_n_per_key

_BLOCK_SCHEMA = """
    shard bigint, ids array<bigint>, maxima array<bigint>, minima array<bigint>,
    forward array<bigint>
"""
_HIT_SCHEMA = pa.schema((name, pa.int64()) for name in ("query_id", "vec_id", "score"))
_BLOCKS_PER_GROUP = 4


@dataclass(frozen=True)
class SearchConfig:
    """Search sizing: each task handles about `shard_rows` documents and `batch_rows` queries."""

    block_rows: int = 16
    shard_rows: int = 8192
    batch_rows: int = 8192


def quantize(
    embeddings: DataFrame,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return `vec_id` and an integer `vector`, quantizing each component x to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the smallest vector.
    """
    values = col(vector_col).cast("array<double>")
    is_finite = forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (
        embeddings.where(col(id_col).isNotNull() & is_finite)
        .groupBy(col(id_col).cast("bigint").alias("vec_id"))
        .agg(F.min(transform(values, lambda x: floor(x * scale))).alias("vector"))
    )


def search(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    skip_own_id: bool = True,
    layout: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return up to `k` top documents per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must be outputs of `quantize`. Ties go to the smaller id, and short vectors are
    zero-padded. A score that overflows 64 bits fails the job. Each task searches one index shard
    for one query batch, so neither input is broadcast and task size is independent of input size.
    """
    if k < 1:
        raise ValueError("At least one document must be asked for")
    queries, documents = (
        staged(df.select("vec_id", "vector")) for df in (queries, documents)
    )
    num_batches = num_chunks(queries.count(), layout.batch_rows)
    shards = num_chunks(documents.count(), layout.shard_rows)

    def search_shard(query_batch: pa.Table, blocks: pa.Table) -> pa.Table:
        hits = []
        if query_batch.num_rows and blocks.num_rows:
            vectors = _to_padded_matrix(query_batch["vector"])
            index = BlockIndex(blocks, largest_weight=_max_abs(vectors))
            for query_id, query in zip(query_batch["vec_id"].to_pylist(), vectors):
                top_hits = index.best(
                    query, k, skipped=query_id if skip_own_id else None
                )
                hits += [(query_id, *hit) for hit in top_hits]
        return pa.Table.from_batches([rows_to_batch(hits, _HIT_SCHEMA)])

    replicated_queries = queries.select(
        "*",
        hash_bucket("vec_id", among=num_batches).alias("batch"),
        explode_range(shards).alias("shard"),
    )
    blocks = build_index(documents, shards, layout.block_rows)
    hits = (
        replicated_queries.groupBy("shard", "batch")
        .cogroup(
            blocks.withColumn("batch", explode_range(num_batches)).groupBy(
                "shard", "batch"
            )
        )
        .applyInArrow(search_shard, from_arrow_schema(_HIT_SCHEMA))
    )
    ranked = top_n_per_key(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def build_index(documents: DataFrame, shards: int, block_rows: int) -> DataFrame:
    """Return one row per block with its shard, ids, term maxima, minima and flattened vectors."""

    def split_into_blocks(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by("vec_id")
        vectors = _to_padded_matrix(sorted_shard["vector"])
        starts = np.arange(0, len(vectors), block_rows)
        num_terms = vectors.shape[1]
        row_offsets = np.append(starts, len(vectors))
        block_offsets = np.arange(len(starts) + 1)

        def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
            return pa.ListArray.from_arrays(offsets, values.ravel())

        return pa.table(
            {
                "shard": sorted_shard["shard"].take(starts),
                "ids": to_list_array(row_offsets, sorted_shard["vec_id"].to_numpy()),
                "maxima": to_list_array(
                    block_offsets * num_terms, np.maximum.reduceat(vectors, starts)
                ),
                "minima": to_list_array(
                    block_offsets * num_terms, np.minimum.reduceat(vectors, starts)
                ),
                "forward": to_list_array(row_offsets * num_terms, vectors),
            }
        )

    block_group = expr(f"vec_id div {block_rows * _BLOCKS_PER_GROUP}")
    sharded = documents.withColumn("shard", hash_bucket(block_group, among=shards))
    return sharded.groupBy("shard").applyInArrow(split_into_blocks, _BLOCK_SCHEMA)


class BlockIndex:
    """In-memory index of one shard, for queries with absolute weights up to `largest_weight`."""

    def __init__(self, blocks: pa.Table, largest_weight: int):
        maxima = _to_padded_matrix(blocks["maxima"])
        minima = _to_padded_matrix(blocks["minima"])
        self._terms = maxima.shape[1]
        max_score = (
            self._terms
            * max(largest_weight, 1)
            * max(_max_abs(maxima), _max_abs(minima))
        )
        # Use the fastest dtype that represents every inner product exactly.
        dtype = (
            np.float32
            if max_score <= 2**24
            else np.float64 if max_score <= 2**53 else object
        )
        self._maxima = maxima.astype(dtype)
        self._minima = minima.astype(dtype)
        self._ids = _to_padded_matrix(blocks["ids"])
        self._is_filled = _padding_mask(blocks["ids"])
        self._forward = (
            _to_padded_matrix(blocks["forward"])
            .astype(dtype)
            .reshape(*self._ids.shape, -1)
        )
        self.blocks_scored = 0

    def best(
        self, query: np.ndarray, k: int, skipped: int | None = None
    ) -> list[tuple[int, int]]:
        """Return the ids and scores of the top `k` documents, by descending score."""
        weights = np.zeros(self._terms, self._forward.dtype)
        weights[: len(query)] = query[: self._terms].tolist()
        upper_bounds = self._maxima @ np.maximum(
            weights, 0
        ) + self._minima @ np.minimum(weights, 0)
        pending = np.argsort(-upper_bounds)
        ids = np.empty(0, np.int64)
        scores = weights[:0]
        batch_size = 1
        threshold = -np.inf
        # Doubling the batch size costs at most twice the work but needs far fewer NumPy calls.
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            self.blocks_scored += len(blocks)
            doc_scores = self._forward[blocks].reshape(-1, self._terms) @ weights
            doc_ids = self._ids[blocks].ravel()
            is_candidate = (doc_scores >= threshold) & self._is_filled[blocks].ravel()
            if skipped is not None:
                is_candidate &= doc_ids != skipped
            ids = np.append(ids, doc_ids[is_candidate])
            scores = np.append(scores, doc_scores[is_candidate])
            top_indices = np.lexsort([ids, -scores])[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(ids) == k:
                threshold = scores[-1]
                pending = pending[upper_bounds[pending] >= threshold]
        return list(zip(ids.tolist(), map(int, scores)))


def _padding_mask(lists: pa.ChunkedArray) -> np.ndarray:
    """Return a mask with one row per list and at least one column; False marks padding."""
    lengths = lists.combine_chunks().value_lengths().to_numpy()
    return np.arange(max(lengths.max(), 1)) < lengths[:, None]


def _to_padded_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert integer lists to a zero-padded matrix with one row per list."""
    mask = _padding_mask(lists)
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = lists.combine_chunks().flatten().to_numpy()
    return matrix


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))
