import random
import string
from collections import Counter
from pydoc_data.topics import topics

from downfield.llm.quality import QualityRules, judge_quality, filter_by_quality
from downfield.llm.queries import quality_verdicts
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, split_words

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = (i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1)
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(5)}
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


# Synthetic low-quality text: random characters and highly repetitive log lines.
def generate_random_text(length: int) -> str:
    return "".join(
        random.Random(length).choices(string.printable[:95] + " " * 5, k=length)
    )


def generate_log_lines(count: int) -> str:
    return "".join(
        f"connection-established-to-the-primary-server id={n}\n" for n in range(count)
    )


def test_counts_match_reference_on_edge_case_texts(documents):
    texts = [
        "a\n\na\n \n \na\r\na",
        "#*$%&|<>@ " * 3,
        "a a a a a a",
        generate_text(1, 9),
        generate_text(1, 10),
    ]
    texts += [f"v w x y z {generate_text(2, length)} v w x y z" for length in (39, 40)]
    rows = [*((0, text, "s") for text in texts), *EDGE_CASE_DOCUMENTS]

    result = judge_quality(documents(*rows)).collect()

    assert len(result) == len(rows)
    for row in result:
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(row.text)
        assert row.kept == (not row.base_failed)


def test_compression_filter_rejects_texts_that_pass_base_rules(documents):
    texts_by_reason = {
        "repetitive": generate_log_lines(200),
        "incompressible": generate_random_text(6000),
        "odd_chunks": generate_text(1, 400)
        + generate_log_lines(60)
        + generate_random_text(3000),
        None: generate_text(1, 4000) + generate_random_text(1500),
    }
    docs_df = documents(
        *((0, text, reason) for reason, text in texts_by_reason.items())
    )

    result = judge_quality(docs_df).collect()

    assert not any(row.base_failed for row in result)
    assert [row.reason for row in result] == [row.source for row in result]
    assert [tuple(row) for row in filter_by_quality(docs_df).collect()] == [
        (0, texts_by_reason[None], None)
    ]


def test_compression_thresholds_depend_on_length():
    rules = QualityRules(bands=[(100, 0.4, 1.0), (10_000, 0.2, 0.6)])

    assert rules.band(0) == (0.4, 1.0)
    assert [round(threshold, 9) for threshold in rules.band(1000)] == [0.3, 0.8]
    assert rules.band(10**9) == (0.2, 0.6)


def test_real_english_text_passes_compression_thresholds(documents):
    pydoc_rows = [
        (0, text, name) for name, text in topics.items() if "+---" not in text
    ]

    reasons = {row.reason for row in judge_quality(documents(*pydoc_rows)).collect()}

    assert None in reasons and reasons <= {None, "too_short", "repeated_words"}


def test_quality_verdicts_keep_sample_documents_labelled_good(spark, sample_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )

    report_df = quality_verdicts(spark, sample_dir)

    rows = report_df.join(docs_df, "doc_id").join(labels_df, "doc_id", "left").collect()
    assert len(rows) == docs_df.count()
    assert all(
        tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(row.text)
        for row in rows
    )
    assert all(
        row.kept != row.base_failed
        for row in rows
        if row.quality == 1 or row.base_failed
    )
