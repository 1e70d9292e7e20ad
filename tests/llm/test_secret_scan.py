import base64
import bz2
import gzip
import hashlib
import json
import lzma
import re
import zlib

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from downfield.llm import secret_scan
from downfield.llm.decoders import DecodedText
from downfield.llm.queries import secret_spans
from downfield.llm.secret_scan import SecretScanner, find_secrets, redacted
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text

# All credentials in this file are fake and used only in tests.
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0TEST0KEY0"
SECRET_ASSIGNMENT = "password=made-up-for-a-test"

scan = SecretScanner().scan


def make_base64_encoder(compress):
    return lambda text: base64.b64encode(compress(text.encode())).decode()


ENCODINGS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "backslashes": lambda text: "".join(
        f"\\u{ord(character):04x}" for character in text
    ),
    "references": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "full width": lambda text: re.sub(
        "[!-~]", lambda match: chr(ord(match[0]) + 0xFEE0), text
    ),
    "zero width": "\N{ZERO WIDTH SPACE}".join,
    "base64": make_base64_encoder(bytes),
    "url-safe base64": lambda text: base64.urlsafe_b64encode(
        b"\xff\xfe " + text.encode()
    ).decode(),
    "gzip": make_base64_encoder(gzip.compress),
    "zlib": make_base64_encoder(zlib.compress),
    "zstd": make_base64_encoder(zstandard.compress),
    "bzip2": make_base64_encoder(bz2.compress),
    "xz": make_base64_encoder(lzma.compress),
}


def reference_spans(text: str) -> list[tuple]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    spans = [
        (m.span(), 0)
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        (m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    spans += [(m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    spans.sort(key=lambda finding: (finding[0][0], finding[1]))
    return [(("assign", "access", "hex")[kind], *span) for span, kind in spans]


FRAGMENTS = [
    "Token",
    "secret",
    "api_key",
    "to\N{KELVIN SIGN}en",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "AKIA",
]
FRAGMENTS += [
    "01234567",
    "abcdef",
    "XYZ",
    "%",
    "%25",
    "41",
    "\\",
    "\\ud800",
    "&#0;",
    "&amp;",
    "x^",
]
FRAGMENTS += [
    "\N{GRINNING FACE}",
    "\N{ZERO WIDTH SPACE}",
    "\x1f\x8b\x08",
    "QUtJQQ",
    "\xef\xbc\x80",
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_plaintext_findings_match_reference_and_all_spans_are_in_bounds(text):
    findings = scan(text)

    assert [finding[:3] for finding in findings if not finding[3]] == reference_spans(
        text
    )
    assert all(0 <= start < end <= len(text) for _, start, end, _ in findings)


def test_short_match_is_dropped_and_suppresses_overlapping_match():
    assert scan("token=secret: made-up-for-a-test") == []


@pytest.mark.parametrize("outer", ENCODINGS)
@pytest.mark.parametrize("inner", ENCODINGS)
def test_detects_secret_under_any_two_encodings(inner, outer):
    encoded = ENCODINGS[outer](ENCODINGS[inner](f"id {FAKE_ACCESS_KEY} end"))

    findings = scan(f"\N{GRINNING FACE} see {encoded} here")

    assert "access" in {kind for kind, *_ in findings}
    assert all(6 <= start < end <= 6 + len(encoded) for _, start, end, _ in findings)


def test_spans_map_to_offsets_in_original_text():
    assert scan(f"a%20b%20%41{FAKE_ACCESS_KEY[1:-1]}%30%20c") == [
        ("access", 8, 32, ["url"])
    ]
    assert scan(f"x %2541{FAKE_ACCESS_KEY[1:]} y") == [
        ("access", 2, 26, ["url", "url"])
    ]
    encoded = ENCODINGS["base64"](f"hidden   {FAKE_ACCESS_KEY} after it")
    assert scan(f"/get/{encoded}") == [("access", 5 + 12, 5 + 39, ["base64"])]


def test_detects_secret_in_line_wrapped_base64():
    wrapped = base64.encodebytes(
        f"{'.' * 48}{FAKE_ACCESS_KEY}{'.' * 80}".encode()
    ).decode()

    assert scan(wrapped) == [("access", 64, 92, ["base64"])]
    assert scan(json.dumps(wrapped)) == [("access", 65, 94, ["unicode", "base64"])]


@pytest.mark.parametrize("codec", ["utf-16", "utf-16-le", "utf-16-be"])
def test_detects_secret_in_utf16_text_and_encoded_shell_command(codec):
    command = base64.b64encode(
        f"\xe9 {ENCODINGS['url'](FAKE_ACCESS_KEY)}".encode(codec)
    ).decode()
    mojibake = f"id {FAKE_ACCESS_KEY} end".encode(codec).decode("latin-1")

    ((_, start, end, _),) = scan(mojibake)

    assert mojibake[start:end] == "\0".join(FAKE_ACCESS_KEY)
    assert ("access", ["base64", "utf-16", "url"]) in [
        (finding[0], finding[3]) for finding in scan(command)
    ]


def test_decodes_deeply_nested_encodings():
    text = SECRET_ASSIGNMENT
    for _ in range(12):
        text = ENCODINGS["gzip"](text)

    assert [(kind, layers) for kind, *_, layers in scan(text)] == [
        ("assign", ["base64", "gzip"] * 12)
    ]


def test_nested_escapes_in_long_line_stay_within_decode_budget():
    escaped_key, padding = f"&{'amp;' * 100}#65;{FAKE_ACCESS_KEY[1:]}", generate_text(
        1, 20_000
    )

    findings = SecretScanner(spare_chars=0).scan(f"{padding} {escaped_key} {padding}")

    start = len(padding) + 1
    assert findings == [("access", start, start + len(escaped_key), ["unicode"] * 101)]


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 40), st.integers(0, 40), st.sampled_from([1, 50]), st.data())
def test_detects_partially_escaped_multiword_secret(
    words_before, words_after, gap, data
):
    characters = list((" " * gap).join(["token", "=", "made-up-for-a-test"]))
    for i in data.draw(st.sets(st.integers(0, len(characters) - 1), max_size=3)):
        encoding = data.draw(st.sampled_from(["url", "backslashes", "references"]))
        characters[i] = ENCODINGS[encoding](characters[i])
    prefix = "%21 " + "word " * words_before
    escaped_secret = "".join(characters)

    findings = scan(prefix + escaped_secret + " word" * words_after + " &#33;")

    assert ("assign", len(prefix), len(prefix + escaped_secret)) in [
        finding[:3] for finding in findings
    ]


def test_cyclic_decodings_terminate(monkeypatch):
    def decode_reversed(text, limit):
        return [DecodedText("mirror", text[::-1], lambda start, end: (0, len(text)))]

    monkeypatch.setattr(secret_scan, "decodings", decode_reversed)

    assert scan(FAKE_ACCESS_KEY[::-1]) == [("access", 0, 20, ["mirror"])]


@pytest.mark.parametrize("encoding", ["gzip", "zstd", "bzip2", "xz"])
def test_decompression_bomb_is_reported_as_unreadable(encoding):
    bomb = ENCODINGS[encoding](" " * 20_000_000 + FAKE_ACCESS_KEY).rstrip("=")

    findings = SecretScanner(spare_chars=1000).scan(f"{FAKE_ACCESS_KEY} {bomb} end")

    assert findings[0] == ("access", 0, 20, [])
    assert ("unreadable", 21, 21 + len(bomb), ["base64", encoding]) in findings


def test_redaction_replaces_only_secrets(documents):
    encoded_key = ENCODINGS["url"](FAKE_ACCESS_KEY)
    rows = [
        (1, f"a {SECRET_ASSIGNMENT} b token={'0f' * 10} c {encoded_key}", "s"),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows.append((2, f"{generate_text(1, 50_000)} {FAKE_ACCESS_KEY}", "s"))

    findings_col = find_secrets("text").alias("found")
    result = (
        documents(*rows)
        .select("*", redacted("text").alias("clean"), findings_col)
        .collect()
    )

    changed = {row.doc_id: row for row in result if row.clean != row.text or row.found}
    assert changed.keys() == {1, 2}
    assert changed[1].clean == "a [SECRET] b [SECRET] c [SECRET]"
    assert [finding.kind for finding in changed[1].found] == [
        "assign",
        "assign",
        "hex",
        "access",
    ]
    assert changed[2].clean == f"{generate_text(1, 50_000)} [SECRET]"


def test_secret_spans_match_reference_on_sample_data(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()

    report = {
        row.doc_id: tuple(row)[1:] for row in secret_spans(spark, sample_dir).collect()
    }

    assert len(report) == len(rows) and any(row[-1] for row in report.values())
    for row in rows:
        spans = reference_spans(row.text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (serialized_spans.count(kind) for kind in ("assign", "access", "hex"))
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert report[row.doc_id] == (*counts, digest, serialized_spans)
