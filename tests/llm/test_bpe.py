import hashlib
import os
import random
import time
import unicodedata

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from downfield.llm import bpe
from downfield.llm.bpe import Encoder, Tokenizer, recover_merges, read_ranks
from downfield.llm.queries import (
    VOCABULARY_FILE,
    load_default_tokenizer,
    token_round_trip,
)
from downfield.llm.splitting import SPLIT_PATTERN
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_encoders(ranks: dict[bytes, int]) -> tuple[Encoder, tiktoken.Encoding]:
    latin1_ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Encoder(latin1_ranks, recover_merges(latin1_ranks), SPLIT_PATTERN), reference


def load_published_encoders(filename: str) -> tuple[Encoder, tiktoken.Encoding]:
    return build_encoders(
        read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], filename))
    )


@pytest.fixture(scope="module")
def standard() -> tuple[Encoder, tiktoken.Encoding]:
    return load_published_encoders(VOCABULARY_FILE)


def assert_same_ids(encoders: tuple[Encoder, tiktoken.Encoding], text: str) -> None:
    encoder, reference = encoders
    assert encoder.encode(text).tolist() == reference.encode_ordinary(text)


@settings(max_examples=1000, deadline=None)
@given(st.text() | st.text("aeinst' \n\t\x1c\x85\xa0=-.01\xe9", max_size=200))
def test_backtracking_encoder_matches_tiktoken(standard, text):
    assert_same_ids(standard, text)


@pytest.mark.parametrize("plane", range(17))
def test_every_unicode_character_matches_tiktoken(standard, plane):
    plane_chars = map(chr, range(plane << 16, (plane + 1) << 16))
    # Surrogates cannot occur in UTF-8.
    valid_chars = (char for char in plane_chars if unicodedata.category(char) != "Cs")

    assert_same_ids(standard, "".join(f"a{char}'s {char} " for char in valid_chars))


def test_multilingual_vocabulary_matches_tiktoken():
    ranks = read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )
    tokens = random.Random(0).choices(list(ranks), k=30_000)

    assert_same_ids(
        build_encoders(ranks),
        b"".join(map(bytes.strip, tokens)).decode(errors="ignore"),
    )


@pytest.mark.parametrize("seed", range(20))
def test_small_vocabularies_with_competing_merges_match_tiktoken(seed):
    rng, ranks = random.Random(seed), dict(BYTE_RANKS)
    for _ in range(30):
        ids = build_encoders(ranks)[1].encode_ordinary(
            "".join(rng.choices("abc", k=40))
        )
        i = rng.randrange(len(ids) - 1)
        tokens = list(ranks)
        ranks.setdefault(tokens[ids[i]] + tokens[ids[i + 1]], len(ranks))
    encoders = build_encoders(ranks | {b"xyz": len(ranks)})

    for text in [
        "xyz",
        "xyzxyz",
        *("".join(rng.choices("aabc", k=60)) for _ in range(100)),
    ]:
        assert_same_ids(encoders, text)


@pytest.mark.parametrize("unit", ["a", "=", "ab", "thetion", "0"])
def test_long_pretoken_encodes_in_linear_time(standard, unit):
    assert_same_ids(standard, unit * 3001)
    start = time.process_time()

    standard[0].encode(unit * (200_000 // len(unit)))

    assert time.process_time() - start < 10


def test_full_caches_stay_bounded_and_do_not_affect_output(monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_ENTRIES", 50)
    encoders = load_published_encoders(VOCABULARY_FILE)

    assert_same_ids(encoders, generate_text(1, 5000))
    assert max(len(encoders[0]._pieces), len(encoders[0]._compatible)) <= 50


def test_rejects_invalid_vocabularies_and_patterns(spark):
    with pytest.raises(ValueError, match="no token for the byte 0"):
        Tokenizer(spark, {b"a": 0})
    with pytest.raises(ValueError, match="ranks before"):
        Tokenizer(spark, BYTE_RANKS | {b"abc": 256, b"ab": 257})
    with pytest.raises(ValueError, match="capture"):
        Tokenizer(spark, BYTE_RANKS, r"(\w)+")


@pytest.mark.usefixtures("in_many_tasks")
def test_edge_case_texts_round_trip(spark, documents, standard):
    tokenizer = load_default_tokenizer(spark)
    docs_df = documents(*EDGE_CASE_DOCUMENTS, (1, "<|endoftext|>", "s"))

    encoded_df = docs_df.select("text", tokenizer.encode("text").alias("ids"))
    result = encoded_df.select("*", tokenizer.decode("ids")).collect()

    assert len(result) == len(EDGE_CASE_DOCUMENTS) + 1
    for text, ids, decoded in result:
        assert ids == standard[1].encode_ordinary(text or "")
        assert decoded == (text or "").encode()


def test_unknown_token_ids_decode_to_null(spark, table):
    ids_df = table(
        "ids array<bigint>", *zip([[104, 255], [], None, [1, None], [256], [-1], [105]])
    )

    decoded = (
        ids_df.coalesce(1).select(Tokenizer(spark, BYTE_RANKS).decode("ids")).collect()
    )

    assert [row[0] for row in decoded] == [b"h\xff", b"", None, None, None, None, b"i"]


def test_token_round_trip_matches_tiktoken_on_sample_data(spark, sample_dir, standard):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect():
        ids = standard[1].encode_ordinary(row.text)
        expected.append(
            (
                row.doc_id,
                len(ids),
                sha256_hex(" ".join(map(str, ids))),
                sha256_hex(row.text),
            )
        )

    assert sorted(map(tuple, token_round_trip(spark, sample_dir).collect())) == sorted(
        expected
    )
