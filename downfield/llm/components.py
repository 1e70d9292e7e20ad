"""Distributed connected components over an edge list."""

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, min_by

from downfield.llm.packs import rebatch_arrays, mix_hash64
from downfield.llm.tables import staged
from downfield.llm.workers import slice_batches

EDGE_SCHEMA = "node bigint, other bigint"
MAX_EDGES_IN_MEMORY = 500_000


def connected_components(
    edges_df: DataFrame, max_edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each `node` in the edge list with a representative node of its `component`.

    In each iteration, every task contracts its edges into star graphs. Stars that share a node
    produce the edges for the next iteration, until no edges remain. Nodes are ranked in a new
    pseudorandom order each time, so even a long chain converges in about O(log n) iterations. A
    node is shuffled once per edge batch it appears in, regardless of its degree.
    """
    labels_by_iteration = []
    for salt in itertools.count():
        contract = functools.partial(
            _contract_edges, salt=salt, size=max_edges_in_memory
        )
        distinct_edges_df = staged(edges_df.distinct())
        stars_df = distinct_edges_df.mapInArrow(
            contract, "node bigint, centre bigint, rank bigint"
        )
        representative = min_by("centre", "rank").over(Window.partitionBy("node"))
        labeled_df = staged(
            stars_df.select("node", "centre", representative.alias("component"))
        )
        labels_by_iteration.append(labeled_df.select("node", "component").distinct())
        unmerged_df = labeled_df.where(col("centre") != col("component"))
        if unmerged_df.isEmpty():
            break
        edges_df = unmerged_df.selectExpr("centre AS node", "component AS other")
    return functools.reduce(_propagate_components, reversed(labels_by_iteration))


def _propagate_components(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Update an earlier iteration's labels with the components assigned by later iterations."""
    label_mapping_df = staged(
        later.selectExpr("node AS component", "component AS moved_to")
    )
    joined_df = earlier.join(label_mapping_df, "component", "left")
    return joined_df.select(
        "node", coalesce("moved_to", "component").alias("component")
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], salt: int, size: int
) -> Iterator[pa.RecordBatch]:
    edge_arrays = (
        np.column_stack([batch["node"], batch["other"]])
        for batch in slice_batches(batches)
    )
    for edges in rebatch_arrays(edge_arrays, size):
        nodes, roots = _find_local_components(edges, salt)
        ranks = mix_hash64(roots, salt).view(np.int64)
        yield pa.record_batch({"node": nodes, "centre": roots, "rank": ranks})


def spanning_edges(edge_arrays: Iterable[np.ndarray]) -> pa.Table:
    """Reduce edges to a forest with the same connected components, as `EDGE_SCHEMA` rows."""
    forest = np.empty((0, 2), np.int64)
    for edges in rebatch_arrays(edge_arrays, MAX_EDGES_IN_MEMORY):
        nodes, roots = _find_local_components(np.concatenate([forest, edges]))
        forest = np.column_stack([nodes, roots])[nodes != roots]
    return pa.table({"node": forest[:, 0], "other": forest[:, 1]})


def _find_local_components(
    edges: np.ndarray, salt: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and, for each, the lowest-ranked node in its component."""
    ranks = mix_hash64(edges.ravel(), salt).view(np.int64)
    unique_ranks, node_indices = np.unique(ranks, return_inverse=True)
    nodes = np.empty_like(unique_ranks)
    nodes[node_indices] = edges.ravel()
    roots = np.arange(len(nodes))
    endpoints = node_indices.reshape(-1, 2)
    while len(endpoints):
        np.minimum.at(roots, np.maximum(*endpoints.T), np.minimum(*endpoints.T))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return nodes, nodes[roots]
