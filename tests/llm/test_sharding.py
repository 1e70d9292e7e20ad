import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from downfield.llm.queries import document_shards
from downfield.llm.sharding import (
    Packing,
    assign_shards,
    add_sharding_columns,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS

DOC_SIZE_SCHEMA = "doc_id bigint, group bigint, size bigint, tokens bigint"


def shard_imbalance(rows, get_load) -> float:
    """Return the difference between the max and min shard load as a fraction of the mean."""
    totals = Counter()
    for row in rows:
        totals[row.shard] += get_load(row)
    return (max(totals.values()) - min(totals.values())) * len(totals) / totals.total()


def assert_slots_are_contiguous(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def generate_varied_rows(count: int) -> list[tuple]:
    rng = random.Random(0)
    sizes = (int(rng.lognormvariate(7, 1)) + 1 for _ in range(count))
    return [
        (n, n, size, size // rng.choice([2, 5, 12])) for n, size in enumerate(sizes)
    ]


def test_assigns_group_by_highest_dot_product_with_free_capacity(table):
    rows = [(0, 0, 10, 50), (1, 1, 30, 1), (2, 2, 10, 40), (3, 3, 30, 9)]

    assigned = assign_shards(table(DOC_SIZE_SCHEMA, *rows), Packing(2)).collect()

    assert {row.doc_id: row.shard for row in assigned} == {0: 0, 2: 1, 3: 1, 1: 0}


@pytest.mark.usefixtures("in_many_tasks")
def test_balances_bytes_tokens_and_rows_with_multiple_lanes_and_large_groups(table):
    rows = generate_varied_rows(6000) + [
        (-n, -(n % 3) - 1, 3000, 700) for n in range(1, 400)
    ]

    assigned = assign_shards(
        table(DOC_SIZE_SCHEMA, *rows), Packing(8, lane_groups=1000)
    ).collect()

    assert sorted(row[:4] for row in assigned) == sorted(rows)
    assert {row.shard for row in assigned} == set(range(8))
    assert len({(row.group, row.shard) for row in assigned}) == 6003
    assert shard_imbalance(assigned, lambda row: row.size) < 0.005
    assert shard_imbalance(assigned, lambda row: row.tokens) < 0.05
    assert shard_imbalance(assigned, lambda row: 1) < 0.05
    assert_slots_are_contiguous(assigned)


def test_balances_bytes_when_row_count_is_skewed_to_one_group(table):
    rows = generate_varied_rows(2000) + [(None, None, 1, None)] * 1000

    assigned = assign_shards(table(DOC_SIZE_SCHEMA, *rows), Packing(8)).collect()

    assert shard_imbalance(assigned, lambda row: row.size) < 0.005
    assert_slots_are_contiguous(assigned)


def test_oversized_group_gets_dedicated_shard_unless_splitting_is_enabled(table):
    df = table(
        DOC_SIZE_SCHEMA,
        *generate_varied_rows(2000),
        *((-n, -1, 2000, 400) for n in range(1, 1000)),
    )

    unsplit = assign_shards(df, Packing(8)).collect()
    split = assign_shards(df, Packing(8, split_oversized=True)).collect()

    assert {row.shard == 0 for row in unsplit if row.group == -1} == {True}
    assert (
        shard_imbalance(
            [row for row in unsplit if row.group != -1], lambda row: row.size
        )
        < 0.005
    )
    assert shard_imbalance(split, lambda row: row.size) < 0.005


def test_writes_all_edge_case_documents_in_slot_order(documents, tmp_path):
    assigned_df = assign_shards(
        add_sharding_columns(documents(*EDGE_CASE_DOCUMENTS)), Packing(3)
    )

    write_shards(assigned_df, tmp_path / "shards")

    texts = []
    for shard in range(3):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        written = [
            row for path in part_files for row in pq.read_table(path).to_pylist()
        ]
        assert [row["slot"] for row in written] == list(range(len(written)))
        texts += [row["text"] for row in written]
    assert Counter(texts) == Counter(text for _, text, _ in EDGE_CASE_DOCUMENTS)


def test_document_shards_are_deterministic_and_balanced_on_sample_data(
    spark, sample_dir, request
):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    texts = {row.doc_id: row.text.encode() for row in rows}

    report = sorted(document_shards(spark, sample_dir).collect())
    request.getfixturevalue("in_many_tasks")

    assert report == sorted(document_shards(spark, sample_dir).collect())
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert [row[:4] for row in report] == sorted(expected)
    assert len({(texts[row.doc_id], row.shard) for row in report}) == len(
        set(texts.values())
    )
    assert shard_imbalance(report, lambda row: row.size) < 0.005
    assert_slots_are_contiguous(report)
