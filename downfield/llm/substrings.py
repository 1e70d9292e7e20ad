"""Exact substring deduplication: remove passages that occur earlier in the corpus.

1. Window hashes identify candidate duplicate passages (`echoes`).
2. Candidates are partitioned into shards of bounded size. Each shard verifies them by exact match.
3. Each shard compiles its passages into an Aho-Corasick automaton.
4. Documents are streamed through the automata section by section to locate every occurrence. All
   but the first occurrence of each passage are removed.

Running every section through every automaton would be quadratic in the corpus size, so a section
is routed only to the shards that hold its candidate passages.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from downfield.llm.echoes import find_candidate_passages
from downfield.llm.tables import (
    hash_bucket,
    num_chunks,
    private_name,
    staged,
    expand_struct,
)
from downfield.llm.words import utf8_bytes
from downfield.llm.workers import rows_to_batch, apply_row_udf, iter_rows, slice_batches
from downfield.operators.joins import prepare_for_skew_join
from downfield.runtime.sizing import get_shuffle_partitions

_ROW_KEY_FIELDS = [("doc", pa.int64()), ("text_hash", pa.int64())]
_SECTION_SCHEMA = pa.schema(
    [*_ROW_KEY_FIELDS, ("offset", pa.int32()), ("text", pa.binary())]
)
_SPAN_SCHEMA = pa.schema([*_ROW_KEY_FIELDS, ("start", pa.int32()), ("end", pa.int32())])

_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_DIGIT_BITS = 6
_MAX_SOURCE_SHARE = 1 / 16


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for substring deduplication.

    A word is a duplicate if it lies in a run of `window` words that also starts earlier, either in
    a document with a smaller id or at a lower offset in the same one. The other fields affect only
    performance: texts are split into sections of `section` window start positions, and each shard
    receives about `shard_words` words of passages and sections.
    """

    window: int = 20
    section: int = 256
    shard_words: int = 500_000


class _Section(NamedTuple):
    doc: int
    text_hash: int
    offset: int
    candidates: list[dict]
    spelling: str


def remove_repeats(
    documents: DataFrame,
    method: SubstringDedupConfig = SubstringDedupConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove duplicate passages from each text, adding the original `n_words` and `n_removed`.

    Windows are matched against the input, not the deduplicated text. Each word is removed with its
    trailing whitespace; the remaining text and nulls are unchanged. Ids must be integers that
    identify documents. Duplicate rows do not count as earlier occurrences of each other, so they
    get the same result. Rows with a null id are left unchanged and cause no removals elsewhere.
    """
    doc_col, text_hash_col, spans_col, cleaned_col = map(
        private_name, ("doc", "text_hash", "spans", "rest")
    )
    spans_df = (
        find_repeated_spans(documents, method, doc_id, text)
        .groupBy("doc", "text_hash")
        .agg(collect_set(array("start", "end")))
        .toDF(doc_col, text_hash_col, spans_col)
    )
    join_condition = (col(doc_id) == col(doc_col)) & (
        xxhash64(utf8_bytes(text)) == col(text_hash_col)
    )
    joined_df = documents.join(prepare_for_skew_join(spans_df), join_condition, "left")
    return_schema = f"{cleaned_col} string, n_words bigint, n_removed bigint"
    cleaned_df = expand_struct(
        joined_df, apply_row_udf(_cut, return_schema, utf8_bytes(text), spans_col)
    )
    return cleaned_df.withColumn(text, coalesce(cleaned_col, text)).drop(
        doc_col, text_hash_col, spans_col, cleaned_col
    )


def find_repeated_spans(
    documents: DataFrame,
    method: SubstringDedupConfig = SubstringDedupConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return duplicate word spans, which may overlap: `doc`, `text_hash`, `start`, exclusive `end`."""
    texts_df = documents.select(
        col(doc_id).cast("bigint").alias("doc"), utf8_bytes(text).alias("text")
    )
    texts_df = texts_df.where(col("doc").isNotNull())
    candidates_df = staged(
        find_candidate_passages(texts_df, method.window, method.section)
    )
    routed_df = _split_into_sections(texts_df, method).join(
        staged(_route_sections(candidates_df, method)), ["doc", "offset"]
    )
    return staged(
        routed_df.groupBy("shard").applyInArrow(
            _search_shard, from_arrow_schema(_SPAN_SCHEMA)
        )
    )


def _split_into_sections(
    texts_df: DataFrame, method: SubstringDedupConfig
) -> DataFrame:
    """Split texts into overlapping sections so that each window is fully contained in exactly one."""
    stride = method.section
    overlap = method.window - 1

    def iter_sections(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc, text_hash, text in iter_rows([batch]):
            words = text.split()
            for offset in range(0, len(words) - overlap, stride):
                yield doc, text_hash, offset, b" ".join(
                    words[offset : offset + stride + overlap]
                )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            rows_to_batch(iter_sections(batch), _SECTION_SCHEMA)
            for batch in slice_batches(batches)
        )

    hashed_df = texts_df.select("doc", xxhash64("text").alias("text_hash"), "text")
    return hashed_df.mapInArrow(split_batches, from_arrow_schema(_SECTION_SCHEMA))


def _route_sections(
    candidates_df: DataFrame, method: SubstringDedupConfig
) -> DataFrame:
    """Return the target shards of each section, with its candidates for each shard.

    Candidates with the same source are co-located so that their common passage is compiled once.
    A hot source that would dominate a shard is salted across several shards.
    """

    def get_section_offset(start_col: str) -> Column:
        return col(start_col) - col(start_col) % method.section

    def build_occurrence(doc_col: str, offset_col: str, start_col: str) -> Column:
        candidate = struct(col(start_col).alias("start"), "words").alias("candidate")
        return struct(
            col(doc_col).alias("doc"), col(offset_col).alias("offset"), candidate
        )

    source_keys = ["source", "source_offset"]
    with_offsets_df = candidates_df.withColumns(
        {
            "offset": get_section_offset("start"),
            "source_offset": get_section_offset("source_start"),
        }
    )
    load = F.sum(col("words") + 2 * method.section)
    num_shards = num_chunks(with_offsets_df.agg(load).first()[0], method.shard_words)
    num_shards = max(num_shards, get_shuffle_partitions(candidates_df.sparkSession))
    num_salts = ceil(load / (_MAX_SOURCE_SHARE * method.shard_words)).alias("parts")
    hot_sources_df = (
        with_offsets_df.groupBy(*source_keys).agg(num_salts).where(col("parts") > 1)
    )
    salt = hash_bucket("doc", "offset", among=coalesce("parts", lit(1)))
    occurrences = array(
        build_occurrence("doc", "offset", "start"),
        build_occurrence(*source_keys, "source_start"),
    )
    return (
        with_offsets_df.join(staged(hot_sources_df), source_keys, "left")
        .select(
            hash_bucket(*source_keys, salt, among=num_shards).alias("shard"),
            inline(occurrences),
        )
        .groupBy("shard", "doc", "offset")
        .agg(collect_set("candidate").alias("candidates"))
    )


def _search_shard(routed: pa.Table) -> pa.Table:
    sorted_table = routed.sort_by([("doc", "ascending"), ("offset", "ascending")])
    encoded_texts, width = _encode_fixed_width(sorted_table["text"].combine_chunks())
    columns = (sorted_table[name].to_pylist() for name in _Section._fields[:-1])
    sections = list(map(_Section, *columns, encoded_texts))

    automaton = ahocorasick.Automaton()
    for passage_id, passage in enumerate(_verify_candidates(sections, width)):
        automaton.add_word(passage, (passage_id, len(passage) // width))
    automaton.make_automaton()
    spans = (
        _find_later_occurrences(automaton, sections, width) if len(automaton) else ()
    )
    return pa.Table.from_batches([rows_to_batch(spans, _SPAN_SCHEMA)])


def _encode_fixed_width(texts: pa.Array) -> tuple[list[str], int]:
    """Dictionary-encode words as fixed-width codes; return the encoded texts and the code width.

    Long words then cost the automaton no more than short ones. The first character of each code
    uses a separate range, so a match cannot start in the middle of a word.
    """
    words = pc.split_pattern(texts, " ")
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    width = max(1, math.ceil(int(word_ids.max()).bit_length() / _DIGIT_BITS))
    digits = (
        word_ids[:, None] >> _DIGIT_BITS * np.arange(width, dtype=np.int32)
    ) % 2**_DIGIT_BITS
    digits[:, 0] += 2**_DIGIT_BITS
    encoded = digits.astype(np.uint8).tobytes().decode("ascii")
    offsets = (words.offsets.to_numpy() * width).tolist()
    return [encoded[start:end] for start, end in zip(offsets, offsets[1:])], width


def _verify_candidates(sections: list[_Section], width: int) -> list[str]:
    """Return the candidate passages that occur verbatim at two or more positions."""
    positions_by_passage = defaultdict(set)
    for section in sections:
        for candidate in section.candidates:
            start = (candidate["start"] - section.offset) * width
            length = candidate["words"] * width
            if len(passage := section.spelling[start : start + length]) == length:
                positions_by_passage[passage].add((section.doc, candidate["start"]))
    return [
        passage
        for passage, positions in positions_by_passage.items()
        if len(positions) > 1
    ]


def _find_later_occurrences(
    automaton: ahocorasick.Automaton, sections: list[_Section], width: int
) -> Iterator[tuple]:
    """Scan sections in order and yield merged word spans for all but each passage's first match."""
    first_seen = {}
    for section in sections:
        spans = []
        for end_index, (passage_id, n_words) in automaton.iter(section.spelling):
            end = section.offset + end_index // width + 1
            start = end - n_words
            if first_seen.setdefault(passage_id, (section.doc, start)) < (
                section.doc,
                start,
            ):
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        yield from ((section.doc, section.text_hash, *span) for span in spans)


def _cut(text: bytes, spans: list[list[int]] | None) -> tuple[str | None, int, int]:
    if not spans:
        return None, len(text.split()), 0
    words = _WORD_AND_SPACE.findall(text)
    for start, end in spans:
        words[start:end] = [b""] * (end - start)
    leading_whitespace = text[: len(text) - len(text.lstrip())]
    return (leading_whitespace + b"".join(words)).decode(), len(words), words.count(b"")
