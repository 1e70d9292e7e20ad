"""Detect and redact credentials, including those obfuscated by nested encodings.

Each text is scanned independently, so ids, other columns and duplicate rows do not affect results.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import xxhash
from pyspark.sql import Column

from downfield.llm.decoders import DecodedText, Span, decodings
from downfield.llm.words import null_to_empty
from downfield.llm.workers import apply_row_udf

FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, layers: array<string>>>"
)
UNREADABLE = "unreadable"


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret.

    `min_length` applies to the last capture group, or to the whole match if there is none. Matches
    of up to `decoders.MAX_SECRET_WORDS` words on one line are detected even when escaped. The
    default rules match at most three words.
    """

    kind: str
    pattern: re.Pattern
    min_length: int = 0


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
SECRET_RULES = (
    SecretRule(
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        min_length=12,
    ),
    SecretRule("access", re.compile(r"AKIA[A-Z0-9]{14,}")),
    SecretRule("hex", re.compile(r"[0-9a-f]{16,}")),
)


@dataclass(frozen=True)
class SecretScanner:
    """A rule-based secret scanner with a size limit that guards against decompression bombs.

    The decoded layers of a text may total `max_expansion` times its length, plus `spare_chars`.
    A layer over that limit is reported in full as an `unreadable` finding rather than skipped.
    """

    rules: Sequence[SecretRule] = SECRET_RULES
    max_expansion: int = 64
    spare_chars: int = 16 << 20

    def scan(self, text: str) -> list[tuple[str, int, int, list[str]]]:
        """Return the findings in a text, sorted by start, then kind (in rule order), then end."""
        findings = {}
        for decode_path, layer in self._layers(text):
            for kind, span in (
                [(UNREADABLE, None)] if layer is None else self._matches(layer)
            ):
                encodings = [step.encoding for step in decode_path]
                findings.setdefault(
                    (kind, *_map_to_original_span(decode_path, span)), encodings
                )
        kind_order = [*(rule.kind for rule in self.rules), UNREADABLE]
        sorted_findings = sorted(
            findings,
            key=lambda finding: (finding[1], kind_order.index(finding[0]), finding[2]),
        )
        return [(*finding, findings[finding]) for finding in sorted_findings]

    def _layers(
        self, text: str
    ) -> Iterator[tuple[tuple[DecodedText, ...], str | None]]:
        """Yield the text and its decoded layers breadth-first, each with its decoding steps.

        Content already seen at the same original span is not enqueued again. This breaks cycles
        and deduplicates decode paths that differ only in the order of their steps.
        """
        remaining_chars = self.max_expansion * len(text) + self.spare_chars
        worklist, seen = deque([((), text)]), set()
        while worklist:
            decode_path, layer = worklist.popleft()
            yield decode_path, layer
            for decoded in decodings(layer, max(remaining_chars, 0)):
                next_path = (*decode_path, decoded)
                digest = xxhash.xxh3_128_digest(
                    decoded.text.encode(errors="surrogatepass")
                )
                if (
                    not decoded.text
                    or (layer_key := (digest, _map_to_original_span(next_path))) in seen
                ):
                    continue
                seen.add(layer_key)
                remaining_chars -= len(decoded.text)
                if remaining_chars < 0:
                    yield next_path, None
                else:
                    worklist.append((next_path, decoded.text))

    def _matches(self, text: str) -> Iterator[tuple[str, Span]]:
        for rule in self.rules:
            for match in rule.pattern.finditer(text):
                if len(match[match.lastindex or 0]) >= rule.min_length:
                    yield rule.kind, match.span()


def _map_to_original_span(
    decode_path: Sequence[DecodedText], span: Span | None = None
) -> Span:
    """Map a span of the innermost layer (by default, all of it) back to the original text."""
    span = span or (0, len(decode_path[-1].text))
    for step in reversed(decode_path):
        span = step.locate(*span)
    return span


def find_secrets(
    text: Column | str, scanner: SecretScanner = SecretScanner()
) -> Column:
    """Return the findings in a text as a `FINDINGS_SCHEMA` array, which is empty for null input.

    `start` and the exclusive `end` are code point offsets into the original text. `layers` lists
    the encodings applied to the secret, outermost first, and is empty for a plaintext secret.
    """
    return apply_row_udf(scanner.scan, FINDINGS_SCHEMA, null_to_empty(text))


def redacted(
    text: Column | str,
    scanner: SecretScanner = SecretScanner(),
    marker: str = "[SECRET]",
) -> Column:
    """Replace each secret, or group of overlapping secrets, with `marker`.

    Nulls and texts without secrets are returned unchanged.
    """

    def redact(content: str | None) -> str | None:
        if content is None:
            return None
        parts, cursor = [], 0
        for _, start, end, _ in scanner.scan(content):
            if start >= cursor:
                parts += [content[cursor:start], marker]
            cursor = max(cursor, end)
        return "".join([*parts, content[cursor:]])

    return apply_row_udf(redact, "string", text)
