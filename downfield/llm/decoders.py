"""Decoders for encodings that can hide a secret. Each scans a text for segments it can decode.

Binary data is represented as Latin-1 text (one character per byte), so decoders can be chained in
any order.
"""

import binascii
import bisect
import bz2
import contextlib
import functools
import html
import lzma
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import zstandard

Span = tuple[int, int]

# Escapes are decoded with enough same-line context to cover a secret of up to this many words.
MAX_SECRET_WORDS = 16


class DecodedText(NamedTuple):
    """Decoded text, with a function that maps its spans back to spans in the encoded input."""

    encoding: str
    text: str
    locate: Callable[[int, int], Span]


# Full-width ASCII variants and zero-width characters, followed by their UTF-8 byte patterns.
_OBFUSCATION_CHARS = (
    "\N{FULLWIDTH EXCLAMATION MARK}-\N{FULLWIDTH TILDE}"
    "\N{ZERO WIDTH SPACE}-\N{ZERO WIDTH JOINER}\N{WORD JOINER}\N{ZERO WIDTH NO-BREAK SPACE}"
)
_OBFUSCATION_BYTES = (
    r"\xef[\xbc\xbd][\x80-\xbf]|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf"
)
_PERCENT_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}")
_UNICODE_ESCAPE = re.compile(
    r"[\\%]u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\u\{[0-9A-Fa-f]{1,5}\}|\\x[0-9A-Fa-f]{2}"
    r"|\\[\\\"'/nrt]|&#[0-9]{1,7};|&#[Xx][0-9A-Fa-f]{1,6};|&(?:amp|quot|apos|equals|colon);"
    f"|[{_OBFUSCATION_CHARS}]|{_OBFUSCATION_BYTES}"
)
_UNICODE_ESCAPE_START = re.compile(rf"[\\%&\xe2\xef{_OBFUSCATION_CHARS}]")
_REST_OF_WORD = re.compile(r"[^ \n]*")
_CONTEXT_PATTERN = re.compile(rf"[^ \n]*(?: +[^ \n]*){{0,{MAX_SECRET_WORDS - 1}}}")
# Standard or URL-safe Base64, either contiguous or wrapped across long lines.
_BASE64_PATTERN = re.compile(
    r"[A-Za-z0-9+/_-]{16,}(?:(?<=[A-Za-z0-9+/_-]{60})\r?\n[A-Za-z0-9+/_-]+)*"
)
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "\r\n")
# ASCII in UTF-16 of either byte order, where every other byte is zero.
_UTF16_PATTERN = re.compile(r"[\t-~](?:\x00[\t-~]){7,}")

# Magic bytes and decompressor factory for each format.
_COMPRESSION_FORMATS = {
    "gzip": (r"\x1f\x8b\x08", lambda: zlib.decompressobj(16 + zlib.MAX_WBITS)),
    "zlib": (r"\x78[\x01\x5e\x9c\xda]", zlib.decompressobj),
    "zstd": (r"\x28\xb5\x2f\xfd", lambda: zstandard.ZstdDecompressor().decompressobj()),
    "bzip2": (r"BZh[1-9]1AY&SY", bz2.BZ2Decompressor),
    "xz": (r"\xfd7zXZ\x00", lambda: lzma.LZMADecompressor(memlimit=128 << 20)),
}
# Zstandard does not accept an output limit, but a chunk of this size expands to at most 4 MB.
_DECOMPRESS_CHUNK_SIZE = 128


def decodings(text: str, limit: int) -> Iterator[DecodedText]:
    """Yield every single-layer decoding of any segment of the text.

    Decompression stops once the total output across all streams exceeds `limit` characters.
    """
    yield from _decode_escapes(text, "url", _PERCENT_ESCAPE, _decode_percent_escape)
    if _UNICODE_ESCAPE_START.search(text):
        yield from _decode_escapes(
            text, "unicode", _UNICODE_ESCAPE, _decode_unicode_escape
        )
    if "\0" in text:
        for match in _UTF16_PATTERN.finditer(text):
            yield DecodedText(
                "utf-16",
                match[0][::2],
                functools.partial(_map_utf16_span, match.start()),
            )
    yield from _decode_base64(text)
    for encoding, (magic, create_decompressor) in _COMPRESSION_FORMATS.items():
        for header in re.finditer(magic, text):
            content, end = _decompress_stream(
                create_decompressor(), text, header.start(), limit
            )
            limit = max(limit - len(content), 0)
            yield DecodedText(
                encoding,
                content,
                functools.partial(_map_to_full_span, (header.start(), end)),
            )


def _decode_percent_escape(escape: str) -> str:
    return chr(int(escape[1:], 16))


def _decode_unicode_escape(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[0] in "\xe2\xef":
        return escape.encode("latin-1").decode()
    if len(escape) == 1:
        return (
            ""
            if unicodedata.category(escape) == "Cf"
            else unicodedata.normalize("NFKC", escape)
        )
    if len(escape) == 2:
        return {"n": "\n", "r": "\r", "t": "\t"}.get(escape[1], escape[1])
    return chr(int(escape[2:].strip("{}"), 16))


def _decode_escapes(
    text: str,
    encoding: str,
    escape_pattern: re.Pattern,
    decode_escape: Callable[[str], str],
) -> Iterator[DecodedText]:
    """Yield each segment that contains escape sequences, with all of them decoded."""
    for start, end in _find_escape_context_spans(text, escape_pattern):
        # Track each part's start offset in both the decoded segment and the source text.
        parts = []
        decoded_offsets = [0]
        source_offsets = [start]
        for escape in escape_pattern.finditer(text, start, end):
            literal = text[source_offsets[-1] : escape.start()]
            for part, source_end in (
                (literal, escape.start()),
                (decode_escape(escape[0]), escape.end()),
            ):
                parts.append(part)
                decoded_offsets.append(decoded_offsets[-1] + len(part))
                source_offsets.append(source_end)
        decoded = "".join([*parts, text[source_offsets[-1] : end]])
        yield DecodedText(
            encoding,
            decoded,
            functools.partial(_map_escaped_span, decoded_offsets, source_offsets),
        )


def _find_escape_context_spans(text: str, escape_pattern: re.Pattern) -> list[Span]:
    """Find words with escapes plus their same-line context, merging spans that touch or overlap."""
    spans, search_pos, end = [], 0, 0
    while escape := escape_pattern.search(text, search_pos):
        start = (
            escape.start()
            - _CONTEXT_PATTERN.match(text[end : escape.start()][::-1]).end()
        )
        if spans and start <= end:
            start = spans.pop()[0]
        search_pos = _REST_OF_WORD.match(text, escape.end()).end()
        end = _CONTEXT_PATTERN.match(text, search_pos).end()
        spans.append((start, end))
    return spans


def _map_escaped_span(
    written: list[int], origins: list[int], start: int, end: int
) -> Span:
    """Map a decoded span to the source text, including the full escape at either boundary."""
    first = bisect.bisect_right(written, start) - 1
    end_index = bisect.bisect_left(written, end)
    last = end_index if written[end_index : end_index + 1] == [end] else end_index - 1
    return origins[first] + start - written[first], origins[last] + end - written[last]


def _map_utf16_span(origin: int, start: int, end: int) -> Span:
    return origin + 2 * start, origin + 2 * end - 1


def _decode_base64(text: str) -> Iterator[DecodedText]:
    """Decode each Base64 match at all four alignments, since it may include a path or prefix."""
    for match in _BASE64_PATTERN.finditer(text):
        digits = match[0].translate(_TO_STANDARD_BASE64)
        digit_offsets, source_offsets = [0], []
        for line in re.finditer(r"[^\r\n]+", match[0]):
            digit_offsets.append(digit_offsets[-1] + len(line[0]))
            source_offsets.append(match.start() + line.start())
        for skipped in range(4):
            aligned = digits[skipped : len(digits) - ((len(digits) - skipped) % 4 == 1)]
            content = binascii.a2b_base64(aligned + "==").decode("latin-1")
            locate = functools.partial(
                _map_base64_span, digit_offsets, source_offsets, skipped
            )
            yield DecodedText("base64", content, locate)


def _map_base64_span(
    written: list[int], origins: list[int], skipped: int, start: int, end: int
) -> Span:
    """Map a decoded byte range to the span of Base64 digits that encode any of its bits."""

    def to_source_offset(digit_index: int) -> int:
        line_index = bisect.bisect_right(written, digit_index) - 1
        return origins[line_index] + digit_index - written[line_index]

    return (
        to_source_offset(skipped + start * 4 // 3),
        to_source_offset(skipped + (end * 4 - 1) // 3) + 1,
    )


def _decompress_stream(
    decompressor, text: str, start: int, limit: int
) -> tuple[str, int]:
    """Decompress a stream up to any corruption, returning its content and end offset."""
    content, end = bytearray(), start
    supports_max_length = isinstance(
        decompressor, (bz2.BZ2Decompressor, lzma.LZMADecompressor)
    )
    limit_kwargs = {"max_length": limit + 1} if supports_max_length else {}
    with contextlib.suppress(zlib.error, zstandard.ZstdError, lzma.LZMAError, OSError):
        while end < len(text) and len(content) <= limit and not decompressor.eof:
            chunk = text[end : end + _DECOMPRESS_CHUNK_SIZE].encode(
                "latin-1", "replace"
            )
            end += len(chunk)
            content += decompressor.decompress(chunk, **limit_kwargs)
        end -= len(decompressor.unused_data)
    return content.decode("latin-1"), len(text) if len(content) > limit else end


def _map_to_full_span(span: Span, start: int, end: int) -> Span:
    return span
