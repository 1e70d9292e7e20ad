"""Filter out documents that are too short, too repetitive, or too random to be natural language."""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from downfield.llm.tables import expand_struct
from downfield.llm.words import utf8_bytes
from downfield.llm.workers import apply_row_udf, broadcast_factory

# (length in bytes, min ratio, max ratio) for prose, where ratio is compressed size / original size.
# Longer text compresses better. Under a few hundred bytes, prose may not compress at all.
PROSE_COMPRESSION_BANDS = (
    (256, 0.30, 1.00),
    (512, 0.28, 0.88),
    (1_024, 0.26, 0.78),
    (2_048, 0.24, 0.73),
    (4_096, 0.22, 0.70),
    (16_384, 0.18, 0.68),
    (1_048_576, 0.12, 0.66),
)

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, ratio double, n_chunks bigint, n_chunks_outside bigint, reason string
"""
_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_FRAME_OVERHEAD_BYTES = 9


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Base rules: the document must have at least `min_words` words, with at most `max_repeat_percent`
    percent of them in repeated n-grams of `repeat_window` words.

    Compression rules: its Zstandard ratio must be within the band for its length, interpolated from
    `bands`. Chunks of `chunk_bytes` are checked the same way, and at most `max_outside_share` of
    them may be out of range. This catches text whose repetitive and random parts average out.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    bands: Sequence[tuple[int, float, float]] = PROSE_COMPRESSION_BANDS
    chunk_bytes: int = 1024
    max_outside_share: float = 0.3
    level: int = 3

    def band(self, length: int) -> tuple[float, float]:
        """Return the minimum and maximum compression ratio allowed for `length` bytes of text."""
        lengths, *bounds = zip(*self.bands)
        low, high = (
            np.interp(math.log(max(length, 1)), np.log(lengths), ratios)
            for ratios in bounds
        )
        return float(low), float(high)


def judge_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add quality metrics, a `kept` flag and the first rejection `reason`, if any, to each row.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols` (any of #*$%&|<>),
    `n_dup_lines` (non-blank lines that duplicate an earlier line), `n_repeat_words`, `base_failed`,
    the compression `ratio`, `n_chunks` and `n_chunks_outside` (chunks outside their band). Null or
    empty text is rejected as too short. Rows are evaluated independently, including duplicates.
    """
    metrics_df = expand_struct(
        documents, _quality_metrics(documents.sparkSession, rules, text)
    )
    return metrics_df.withColumn("kept", col("reason").isNull())


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Return the rows that pass `judge_quality`, unchanged."""
    return documents.where(
        _quality_metrics(documents.sparkSession, rules, text)["reason"].isNull()
    )


def _quality_metrics(spark: SparkSession, rules: QualityRules, text: str) -> Column:
    def create_compressor(level: int) -> Callable[[bytes], bytes]:
        return zstandard.ZstdCompressor(level=level, write_content_size=False).compress

    get_compressor = broadcast_factory(spark, create_compressor, rules.level)

    def measure_quality(content: bytes) -> tuple:
        words = content.split()
        num_repeated_words = _count_repeated_words(words, rules.repeat_window)
        lines = [line for line in content.split(b"\n") if line.strip()]
        *compression_metrics, reason = _check_compression_ratio(
            content, get_compressor(), rules
        )
        is_short = len(words) < rules.min_words
        base_failed = (
            is_short or 100 * num_repeated_words > rules.max_repeat_percent * len(words)
        )
        if base_failed:
            reason = "too_short" if is_short else "repeated_words"
        return (
            len(words),
            len(content.translate(None, _SPACES_AND_CONTINUATION_BYTES)),
            len(content) - len(content.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)),
            num_repeated_words,
            base_failed,
            *compression_metrics,
            reason,
        )

    return apply_row_udf(measure_quality, _METRICS_SCHEMA, utf8_bytes(text))


def _count_repeated_words(words: list[bytes], ngram_size: int) -> int:
    """Count the words covered by repeated n-grams, including their first occurrences."""
    ngrams = list(zip(*(words[offset:] for offset in range(ngram_size))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return ngram_size + int(np.minimum(np.diff(starts), ngram_size).sum())


def _check_compression_ratio(
    content: bytes, compress: Callable[[bytes], bytes], rules: QualityRules
) -> tuple[float, int, int, str | None]:
    """Return the compression ratio, chunk count, out-of-range chunk count and rejection reason."""

    def compute_ratio(data: bytes) -> float:
        return (
            min(1.0, (len(compress(data)) - _FRAME_OVERHEAD_BYTES) / len(data))
            if data
            else 1.0
        )

    # The last chunk overlaps the previous one so that chunks are equal in size and cover every byte.
    chunk_size = rules.chunk_bytes
    last_start = len(content) - rules.chunk_bytes
    starts = [*range(0, last_start, chunk_size), last_start] if last_start >= 0 else []
    low, high = rules.band(chunk_size)
    num_outliers = sum(
        not low <= compute_ratio(content[start : start + chunk_size]) <= high
        for start in starts
    )

    ratio, (low, high) = compute_ratio(content), rules.band(len(content))
    if not low <= ratio <= high:
        reason = "repetitive" if ratio < low else "incompressible"
    else:
        reason = (
            "odd_chunks"
            if num_outliers > rules.max_outside_share * len(starts)
            else None
        )
    return ratio, len(starts), num_outliers, reason
