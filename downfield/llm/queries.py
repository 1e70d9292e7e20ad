"""Queries that run each operator on a full ingested table with the default settings.

When an operator's output is as large as its input, the query returns digests instead, which are
sufficient to compare two runs.
"""

import hashlib
import itertools
import os
from collections.abc import Iterable, Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from downfield.llm import sharding, top_k_search, url_filter
from downfield.llm.bpe import Tokenizer
from downfield.llm.chat import format_conversations, parse_chat_markup, unescape
from downfield.llm.mixing import MixtureConfig, plan_mix
from downfield.llm.quality import judge_quality
from downfield.llm.secret_scan import SECRET_RULES, find_secrets
from downfield.llm.simhash import near_duplicate_groups
from downfield.llm.substrings import remove_repeats
from downfield.llm.tables import expand_struct
from downfield.llm.words import normalize_whitespace, utf8_bytes
from downfield.llm.workers import rows_to_batch, slice_batches
from downfield.runtime.literals import create_small_df
from downfield.sources.tables import Sources

MIXTURE = MixtureConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Default URL rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_CHAT_DIGEST_SCHEMA = """
    n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, rewrites_history boolean
"""


def sql_definition(name: str) -> str:
    """Return the reference DuckDB SQL that defines the output of the named query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the 50k vocabulary from `tokenizer_dir`, falling back to the TOKENIZER_DIR env var."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Tokenizer.from_file(spark, os.path.join(vocab_dir, VOCABULARY_FILE))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal, and the smallest id among its near duplicates."""
    groups_df = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of removed duplicate words and a digest of the remaining text."""
    deduplicated_df = remove_repeats(_read_documents(spark, data_dir))
    text_digest = sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", text_digest)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext secrets, plus spans of all findings."""
    plaintext_findings = F.filter("secrets", lambda finding: size(finding.layers) == 0)

    def format_findings(findings: Column) -> Column:
        entries = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(entries, ",")

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter(plaintext_findings, lambda finding: finding.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    scanned_df = _read_documents(spark, data_dir).select(
        "doc_id", find_secrets("text").alias("secrets")
    )
    return scanned_df.select(
        "doc_id",
        *(count_findings(rule.kind) for rule in SECRET_RULES),
        sha2(format_findings(plaintext_findings), 256).alias("base_sha256"),
        format_findings(col("secrets")).alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    round_trip = load_default_tokenizer(spark, tokenizer_dir).round_trip("text")
    return expand_struct(_read_documents(spark, data_dir), round_trip).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Pages are allowed by default."""
    rules_df = create_small_df(spark, URL_RULES, url_filter.URL_RULE_SCHEMA)
    classified_df = url_filter.classify_urls(
        Sources(spark, data_dir).table("pages"), rules_df
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top `k` other vectors for each vector whose id is divisible by `query_every`."""
    vectors_df = top_k_search.quantize(Sources(spark, data_dir).table("embeddings"))
    return top_k_search.search(
        vectors_df.where(col("vec_id") % query_every == 0), vectors_df, k
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed back from the output.

    A conversation that fits in one window is hashed in the partition where it was rendered. Only
    the windows of longer ones are shuffled again, then hashed in order, one window at a time.
    """
    windows_df = format_conversations(conversations).drop("turns")
    schema = StructType(
        [windows_df.schema["conv_id"], *StructType.fromDDL(_CHAT_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        grouped = itertools.groupby(rows, key=lambda row: row["conv_id"])
        digests = (
            (conv_id, *_digest_chat_windows(windows)) for conv_id, windows in grouped
        )
        while chunk := list(itertools.islice(digests, 10_000)):
            yield rows_to_batch(chunk, arrow_schema)

    sort_keys = ("conv_id", asc_nulls_last("first_turn"), "part")
    single_window_df = windows_df.where("is_whole")
    multi_window_df = (
        windows_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions(*sort_keys)
    )
    return single_window_df.mapInArrow(compute_digests, schema).unionByName(
        multi_window_df.mapInArrow(compute_digests, schema)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, `kept` flag, compression ratio and any rejection reason."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = judge_quality(_read_documents(spark, data_dir))
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "ratio", "reason"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document by the default mixture, and its source's target."""
    plan_df = plan_mix(_read_documents(spark, data_dir), MIXTURE)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, co-locating identical texts and balancing by bytes.

    Assignments are recomputed from scratch when the shard count changes, so `grown_shard` is null.
    """
    checksum = crc32(utf8_bytes("text")).alias("text_crc32")
    sized_df = sharding.add_sharding_columns(_read_documents(spark, data_dir))
    projected_df = sized_df.select("doc_id", "group", "size", "tokens", checksum)
    return sharding.assign_shards(projected_df, sharding.Packing(shards)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).table("documents")


def _digest_chat_windows(windows: Iterable[dict]) -> tuple:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewrites_history = False
    for window in windows:
        for role, text in parse_chat_markup(window["text"]):
            turns_hasher.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            loss_text = unescape(window["text"][span["start"] : span["end"]])
            loss_hasher.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(window["text"])
        rewrites_history |= window["rewrites_history"]
    digests = (n_turns, turns_hasher.hexdigest(), loss_chars, loss_hasher.hexdigest())
    return *digests, formatted_chars, rewrites_history
