import math
import random

import numpy as np
import pytest

from downfield.llm.top_k_search import (
    BlockIndex,
    SearchConfig,
    build_index,
    quantize,
    search,
)

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, documents, k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in documents
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        hits += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(hits)


def found(table, queries, documents, k: int, **search_kwargs) -> list[tuple]:
    hits_df = search(
        table(VECTOR_SCHEMA, *queries),
        table(VECTOR_SCHEMA, *documents),
        k,
        **search_kwargs
    )
    return sorted(map(tuple, hits_df.collect()))


@pytest.mark.usefixtures("in_many_tasks")
@pytest.mark.parametrize("largest", [1, 100, 2**20, 2**29])
def test_search_matches_brute_force(table, largest):
    rng = random.Random(largest)

    def generate_vector() -> list[int]:
        return [
            rng.randint(-largest, largest) for _ in range(rng.choice([6, 6, 6, 3, 0]))
        ]

    rows = [(vec_id, generate_vector()) for vec_id in range(-200, 200)]
    rows += [(vec_id, [largest] * 6) for vec_id in range(200, 400)]
    queries = [*rows[::9], (999, [1] * 9)]
    config = SearchConfig(block_rows=4, shard_rows=150, batch_rows=25)

    assert found(table, queries, rows, 5, layout=config) == brute_force_top_k(
        queries, rows, 5
    )


def test_search_with_fewer_than_k_documents(table):
    rows = [(1, [1, 2]), (2, [-3, 1])]

    assert found(table, rows[:1], rows, 5) == [(1, 1, 2, -1)]
    assert found(table, rows[:1], rows, 5, skip_own_id=False) == [
        (1, 1, 1, 5),
        (1, 2, 2, -1),
    ]
    assert found(table, rows[:1], rows[:1], 5) == []
    assert found(table, rows, [], 5) == []


def test_prunes_blocks_when_vectors_are_clustered(table):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-100, 100, (50, 16))
    vectors = centroids.repeat(32, axis=0) + rng.integers(-5, 5, (1600, 16))
    rows = list(enumerate(vectors.tolist()))
    blocks = build_index(table(VECTOR_SCHEMA, *rows), shards=1, block_rows=16).toArrow()
    index = BlockIndex(blocks, largest_weight=100)

    top_k = index.best(centroids[7], 5)

    assert top_k == [
        hit[2:] for hit in brute_force_top_k([(-1, centroids[7].tolist())], rows, 5)
    ]
    assert blocks.num_rows == 100 and index.blocks_scored <= 3


def test_quantize_rounds_down_and_drops_invalid_rows(table):
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [1.0]),
        (2, [-1.0]),
        (3, []),
        (4, None),
    ]
    rows += [
        (5, [None]),
        (6, [math.nan]),
        (7, [0.0, math.inf]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]

    vectors_df = quantize(table("vec_id bigint, embedding array<float>", *rows))

    assert sorted(map(tuple, vectors_df.collect())) == [
        (1, [128, -1]),
        (2, [-256]),
        (3, []),
    ]
