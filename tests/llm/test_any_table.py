"""Tests shared across operators: empty inputs, column name collisions and SQL parity."""

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from downfield.columns import keep
from downfield.llm import queries, sharding, top_k_search, url_filter
from downfield.llm.chat import format_conversations
from downfield.llm.quality import judge_quality
from downfield.llm.simhash import near_duplicate_groups
from downfield.llm.substrings import remove_repeats
from downfield.llm.tables import with_prefix_sum
from downfield.runtime.literals import create_small_df
from tests.llm.corpus import generate_text
from tests.support.compare import assert_same_rows, run_sql

REPORT_QUERIES = [
    queries.simhash_components,
    queries.repeated_passage_removal,
    queries.secret_spans,
    queries.token_round_trip,
    queries.url_verdicts,
    queries.nearest_embeddings,
    queries.quality_verdicts,
    queries.source_mix,
    queries.document_shards,
    corpus_pipeline.run,
]

# Output and intermediate column names used by the operators, plus some that need quoting.
CONFLICTING_COLUMNS = """
    fingerprint component component_id identity copies doc text_hash offset start n_words Kept
    reason host path rule verdict key group size tokens rows shard slot lane vector score rank
    window part weight target earlier ids decoded token_ids _0 a.b c`d
""".split()


def judge_urls(pages):
    rules_df = create_small_df(
        pages.sparkSession, queries.URL_RULES, url_filter.URL_RULE_SCHEMA
    )
    return url_filter.classify_urls(pages, rules_df)


def search_all(rows):
    vectors_df = top_k_search.quantize(rows)
    return top_k_search.search(vectors_df, vectors_df, 2)


OPERATORS = {
    "near duplicates": near_duplicate_groups,
    "repeated passages": remove_repeats,
    "urls": judge_urls,
    "search": search_all,
    "chat": format_conversations,
    "quality": judge_quality,
    "shards": lambda rows: sharding.assign_shards(
        sharding.add_sharding_columns(rows), sharding.Packing(2)
    ),
    **{
        name: lambda rows, stage=stage: stage(rows.sparkSession, rows, "")
        for name, stage in corpus_pipeline.STAGES
    },
}


@pytest.fixture(scope="module")
def empty_dir(spark, sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "pages", "embeddings", "conversations"):
        df = spark.read.parquet(f"{sample_dir}/{name}.parquet")
        df.limit(0).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("report", REPORT_QUERIES, ids=lambda report: report.__name__)
def test_empty_input_returns_empty_report(spark, empty_dir, report):
    assert report(spark, empty_dir).collect() == []


def test_empty_conversations_return_no_digests(spark, empty_dir):
    conversations_df = spark.read.parquet(f"{empty_dir}/conversations.parquet")

    assert queries.chat_digests(conversations_df).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results_and_pass_through_unless_overwritten(
    table, name
):
    base_df = table(
        "doc_id bigint, text string, source string, url string, vec_id bigint,"
        "embedding array<float>, conv_id bigint, turn bigint, role string",
        *(
            (
                n,
                generate_text(n % 4, 30),
                "s",
                "x://a.net/es/",
                n,
                [n],
                1,
                n,
                "assistant",
            )
            for n in range(6)
        ),
    )
    extended_df = base_df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )

    expected_df = OPERATORS[name](base_df)
    result_df = OPERATORS[name](extended_df)

    assert sorted(keep(result_df, expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )
    passthrough_df = keep(result_df, set(result_df.columns) - set(expected_df.columns))
    assert {value for row in passthrough_df.collect() for value in row} <= {"extra"}


@pytest.mark.parametrize(
    "report",
    [
        queries.repeated_passage_removal,
        queries.url_verdicts,
        queries.nearest_embeddings,
    ],
    ids=lambda report: report.__name__,
)
def test_report_matches_sql_definition(spark, sample_dir, report):
    expected = run_sql(sample_dir, queries.sql_definition(report.__name__))

    assert expected.num_rows > 0
    assert_same_rows(report(spark, sample_dir), expected)


@pytest.mark.usefixtures("in_many_tasks")
def test_prefix_sum_carries_across_range_partitions_of_hot_key(table):
    rows = [(None if i % 3 else f"key {i % 4}", i, i % 7) for i in range(600)]

    result_df = with_prefix_sum(
        table("key string, place int, value int", *rows),
        "sum",
        col("value"),
        ["key"],
        ["place"],
    )

    for row in result_df.collect():
        assert row.sum == sum(
            value for key, _, value in rows[: row.place] if key == row.key
        )
