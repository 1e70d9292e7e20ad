import itertools
import random
import string

import numpy as np
import pytest
import xxhash

from downfield.llm.anchors import (
    COVERING_RADIUS,
    CoveringCode,
    HammingCode,
    find_near_duplicate_edges,
)
from downfield.llm.components import connected_components
from downfield.llm.queries import simhash_components
from downfield.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    generate_text,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = split_words(lowered)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def near_duplicate_components(fingerprints, max_distance: int) -> set[frozenset]:
    pairs = itertools.combinations(fingerprints, 2)
    edges = (
        (src, dst)
        for src, dst in pairs
        if ((src ^ dst) % 2**64).bit_count() <= max_distance
    )
    return reference_components(fingerprints, edges)


def expected_groups(rows) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    component_ids = {}
    for members in near_duplicate_components(
        {value for _, value in doc_fingerprints}, 4
    ):
        doc_ids = [
            doc_id
            for doc_id, value in doc_fingerprints
            if value in members and doc_id is not None
        ]
        component_ids |= dict.fromkeys(members, min(doc_ids, default=None))
    return sorted(
        ((doc_id, value, component_ids[value]) for doc_id, value in doc_fingerprints),
        key=str,
    )


def flip_bits(value: int, bits) -> int:
    return (value ^ sum(1 << bit for bit in bits) ^ 2**63) % 2**64 - 2**63


@pytest.mark.parametrize("order", [2, 3, 4])
def test_hamming_code_covers_every_word(order):
    code = HammingCode(order)
    words = np.arange(2**code.length, dtype=np.uint64)

    nearest = code.nearest(words)

    assert not code.syndromes(nearest).any()
    assert np.bitwise_count(nearest ^ words).max() == COVERING_RADIUS
    assert len(set(nearest)) == 2 ** (code.length - order)


def test_probes_hit_an_index_anchor_for_any_four_bit_flips():
    code = CoveringCode(max_distance=4, code_order=5)
    flip_masks = np.fromiter(
        map(sum, itertools.combinations([1 << bit for bit in range(64)], 4)), "u8"
    )

    for value in (0, 2**64 - 1, 0x1234_5678_9ABC_DEF0):
        probe_anchors = code.visits(np.array([value], np.uint64))["anchor"]
        index_anchors = code.homes(flip_masks ^ np.uint64(value))["anchor"].reshape(
            2, -1
        )

        assert np.isin(index_anchors, probe_anchors).any(axis=0).all()
        assert len(probe_anchors) <= code.visits_each == 172


@pytest.mark.usefixtures("in_many_tasks")
@pytest.mark.parametrize(
    "distance, order, cell_visits", [(4, 5, 3000), (3, 4, 100), (0, 6, 100)]
)
def test_edge_components_match_brute_force_with_skewed_buckets(
    table, distance, order, cell_visits
):
    rng = random.Random(distance)
    fingerprints = {flip_bits(7, rng.sample(range(31, 64), 3)) for _ in range(400)}
    for _ in range(60):
        value = rng.getrandbits(63)
        for _ in range(8):
            fingerprints.add(
                value := flip_bits(value, rng.sample(range(64), rng.randint(3, 5)))
            )

    edges_df = find_near_duplicate_edges(
        table("fingerprint bigint", *zip(fingerprints)), distance, order, cell_visits
    )

    assert reference_components(
        fingerprints, edges_df.collect()
    ) == near_duplicate_components(fingerprints, distance)


def test_clique_does_not_emit_all_pairs(table):
    fingerprints = [
        flip_bits(0, bits) for bits in itertools.combinations(range(31, 64), 2)
    ]

    edges = find_near_duplicate_edges(
        table("fingerprint bigint", *zip(fingerprints)), 4
    ).collect()

    assert len(reference_components(fingerprints, edges)) == 1
    assert len(edges) < 10 * len(fingerprints)


@pytest.mark.usefixtures("in_many_tasks")
def test_connected_components_of_chain_star_and_isolated_edges(table):
    edges = [(node, node + 1) for node in range(2000)]
    edges += [(-1, -leaf) for leaf in range(2, 1500)] + [
        (5000, 5001),
        (5001, 5000),
        (6000, 6000),
    ]

    result = connected_components(
        table("node bigint, other bigint", *edges), 200
    ).collect()

    nodes = set(itertools.chain(*edges))
    assert sorted(row.node for row in result) == sorted(nodes)
    assert len({row.component for row in result}) == 4
    assert reference_components(nodes, result) == reference_components(nodes, edges)


@pytest.mark.usefixtures("in_many_tasks")
def test_groups_match_brute_force_on_edge_case_documents(documents):
    original = generate_text(1, 400)
    rows = [
        (doc_id, replace_random_words(original, doc_id, doc_id % 6), "web")
        for doc_id in range(10, 70)
    ]
    rows += [(3, original.upper(), "web"), (4, "one", "web"), *EDGE_CASE_DOCUMENTS]

    result = near_duplicate_groups(documents(*rows)).collect()

    unsigned_rows = (
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in result
    )
    assert sorted(unsigned_rows, key=str) == expected_groups(rows)


def test_deduplication_keeps_one_row_per_group(documents):
    text = generate_text(1, 100)
    rows = [
        (None, text, "a"),
        (8, text, "b"),
        (7, text.upper(), "c"),
        *EDGE_CASE_DOCUMENTS,
    ]

    deduplicated_ids = [
        row.doc_id for row in drop_near_duplicates(documents(*rows)).collect()
    ]

    assert sorted(deduplicated_ids, key=str) == sorted(
        [7, -5, 1003, 1004, 1005, 1006, None, 2**62], key=str
    )


def test_simhash_components_match_reference_on_sample_data(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()

    result = simhash_components(spark, sample_dir).collect()

    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected_groups(rows)
    ]
    assert sorted(map(tuple, result)) == sorted(expected)
