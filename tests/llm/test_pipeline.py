from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from downfield.llm.queries import load_default_tokenizer
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text

# Fake credential, used only in tests.
SECRET = "password=made-up-for-a-test"


@pytest.fixture
def planted(documents):
    rows = [(n, generate_text(n, 80), "abc"[n % 3]) for n in range(30)]
    rows += [(30, generate_text(4, 80).upper(), "a"), (31, "spam " * 80, "a")]
    rows += [(32, f"{generate_text(32, 80)} {SECRET}", "a"), *EDGE_CASE_DOCUMENTS]
    return documents(*rows).withColumn("n_chars", length("text").cast("bigint"))


def test_each_stage_transforms_previous_stage_output(spark, planted, tmp_path):
    results, docs_df = [], planted
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == planted.dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, encoded = (
        Counter(row[0] for row in rows) for rows in results
    )

    assert filtered == Counter([*range(31), 32, 1005, 1006, 1006, None, 2**62])
    assert filtered - deduplicated == Counter([30, 1006])
    assert redacted == deduplicated
    (changed_row,) = set(results[2]) - set(results[1])
    assert (
        changed_row.text == f"{generate_text(32, 80)} [SECRET]"
        and changed_row.n_chars == len(changed_row.text)
    )
    assert set(results[3]) <= set(results[2]) and max(mixed.values()) == 2
    assert encoded == mixed and all(row.decodes_to_text for row in results[4])


def test_end_to_end_run_tokenizes_cleaned_texts(spark, planted, tmp_path):
    planted.write.parquet(str(tmp_path / "documents.parquet"))

    result_df = corpus_pipeline.run(spark, str(tmp_path))

    decoded_col = load_default_tokenizer(spark).decode("token_ids").cast("string")
    texts = dict(result_df.select("doc_id", decoded_col).collect())
    assert texts[32] == f"{generate_text(32, 80)} [SECRET]" and texts[
        4
    ] == generate_text(4, 80)
    assert not {30, 31} & texts.keys()


@pytest.mark.usefixtures("in_many_tasks")
@pytest.mark.parametrize(("place", "shuffles"), list(enumerate([0, 1, 0, 1, 0])))
def test_stage_shuffles_text_at_most_once(spark, sample_dir, place, shuffles):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")

    result_df = corpus_pipeline.STAGES[place][1](spark, docs_df, sample_dir)

    plan = result_df._jdf.queryExecution().executedPlan().toString()
    plan_above_scan, _, scan = plan.partition("FileScan")
    assert "text#" in scan.splitlines()[0]
    assert plan_above_scan.count("Exchange") == shuffles
    assert plan_above_scan.count("Python") == 1 - shuffles
