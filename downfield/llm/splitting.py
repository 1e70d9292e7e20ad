"""Pre-tokenization: split text into the pieces that byte-level BPE encodes independently.

Which characters a split pattern treats as letters or numbers depends on the Unicode version.
tiktoken uses Unicode 16, so characters added later are masked to get the same splits and token ids.
"""

import re

import regex

# The pre-tokenization pattern that the published 50k vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers that `regex` recognizes but that are unassigned in Unicode 16.
_POST_UNICODE_16_LETTERS = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f"
    r"\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee"
    r"\U00011b0a\U00011db0-\U00011ddb\U00011df1"
    r"\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff3"
    r"\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2"
    r"\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    r"\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    r"\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    r"\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    r"\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
_POST_UNICODE_16_NUMBERS = (
    r"\U00011de0-\U00011de9\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    r"\U00016ff4-\U00016ff6"
)
# The first character class is a cheap prefilter, so most characters skip the long lookbehind.
_POST_UNICODE_16_PATTERN = re.compile(
    rf"[^\x00-\u0557](?<=[{_POST_UNICODE_16_LETTERS}{_POST_UNICODE_16_NUMBERS}])"
)
_NONCHARACTER = "\uffff"


def split_text(pattern: "regex.Pattern", text: str) -> list[str]:
    """Return all matches of a pattern with no capture groups, using Unicode 16 letters and numbers."""
    if text.isascii() or not _POST_UNICODE_16_PATTERN.search(text):
        return pattern.findall(text, concurrent=False)
    masked = _POST_UNICODE_16_PATTERN.sub(_NONCHARACTER, text)
    return [text[match.start() : match.end()] for match in pattern.finditer(masked)]
