"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage consumes the output of the previous one, and all but the last preserve the input schema.
The quality rules filter out null and empty texts, and near-duplicate removal keeps one copy of
duplicate rows. A null id or source is treated as a regular value, and extra columns pass through
until the last stage. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from downfield.cli import main
from downfield.llm.mixing import mix_sources
from downfield.llm.quality import filter_by_quality
from downfield.llm.queries import MIXTURE, load_default_tokenizer
from downfield.llm.secret_scan import redacted
from downfield.llm.simhash import drop_near_duplicates
from downfield.llm.tables import private_name, staged, expand_struct
from downfield.llm.words import utf8_bytes
from downfield.sources.tables import Sources


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or too random."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for rows whose text changed."""
    redacted_col = private_name("redacted")
    updates = {"text": col(redacted_col)}
    if "n_chars" in docs.columns:
        new_length = when(col(redacted_col) != col("text"), length(redacted_col))
        updates["n_chars"] = coalesce(new_length, "n_chars")
    return (
        docs.withColumn(redacted_col, redacted("text"))
        .withColumns(updates)
        .drop(redacted_col)
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document 0, 1 or 2 times to approximate the target weight of each source."""
    return mix_sources(docs, MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode back to the original text."""
    return expand_struct(docs, load_default_tokenizer(spark).round_trip("text")).select(
        "doc_id",
        "source",
        col("ids").alias("token_ids"),
        size("ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == utf8_bytes("text")).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", remove_secrets),
    ("source_mixing", mix_to_target_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a directory, materializing each result as Parquet."""
    docs = Sources(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
