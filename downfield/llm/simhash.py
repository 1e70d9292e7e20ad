"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

import itertools
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from downfield.llm.anchors import find_near_duplicate_edges
from downfield.llm.components import connected_components
from downfield.llm.tables import row_identity_key, select_by_identity, staged
from downfield.llm.words import utf8_bytes
from downfield.llm.workers import apply_row_udf
from downfield.operators.joins import prepare_for_skew_join

_VOTE_BATCH_SIZE = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for fingerprinting and near-duplicate matching.

    `code_order` and `cell_visits` tune the performance of `anchors.find_near_duplicate_edges`
    without affecting its result. A lower order replicates each fingerprint to fewer anchors, at
    the cost of more comparisons.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    code_order: int = 5
    cell_visits: int = 200_000


def fingerprint(text: Column | str, method: SimHashConfig = SimHashConfig()) -> Column:
    """Compute a 64-bit SimHash by strict bitwise majority over the XXH64 hashes of the shingles.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than the
    shingle size forms a single shingle; null or a text without words has fingerprint 0.
    """
    shingle_size = method.shingle_words
    seed = method.seed

    def simhash(content: bytes) -> int:
        words = content.lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(min(shingle_size, len(words)))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(seed)), ">u8"
        )
        votes = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8)
            )
            votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True
        )

    return apply_row_udf(simhash, "bigint", utf8_bytes(text))


def near_duplicate_groups(
    documents: DataFrame,
    method: SimHashConfig = SimHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    `component_id` is the smallest id in the row's connected component, including its own. Rows
    with a null id are matched like any other; `component_id` is null only if all the ids are.
    """
    components_df = _assign_components(
        documents, method, col(doc_id).alias("doc_id"), text
    )
    component_ids_df = components_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    labeled_df = components_df.join(
        prepare_for_skew_join(component_ids_df), "component"
    )
    return labeled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    method: SimHashConfig = SimHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per connected component: the one with the smallest id, nulls last."""
    identity_key = row_identity_key(doc_id, text=text)
    sort_key = struct(
        col(doc_id).isNull().alias("is_last"), identity_key.alias("identity")
    )
    components_df = _assign_components(
        documents, method, sort_key.alias("standing"), text
    )
    canonical_df = components_df.groupBy("component").agg(
        F.min("standing")["identity"].alias("identity")
    )
    return select_by_identity(
        documents, identity_key, canonical_df.withColumn("copies", lit(1))
    )


def _assign_components(
    documents: DataFrame, method: SimHashConfig, label: Column, text: str
) -> DataFrame:
    """Return each row's label, fingerprint and connected component."""
    fingerprints_df = staged(
        documents.select(label, fingerprint(text, method).alias("fingerprint"))
    )
    edges_df = find_near_duplicate_edges(
        fingerprints_df, method.max_distance, method.code_order, method.cell_visits
    )
    components_df = staged(
        connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    )
    joined_df = fingerprints_df.join(components_df, "fingerprint", "left")
    return joined_df.withColumn("component", coalesce("component", "fingerprint"))
