"""Synthetic documents for tests."""

import random
import re

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

_SYLLABLES = [
    onset + rime for onset in "bdfgklmnprstvz" for rime in ("a", "e", "i", "or", "un")
]
_COMMON_WORDS = "the of and to in is that it was for on with as by".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate `num_words` words of text with a compression ratio similar to natural language."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.4:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int = 1) -> str:
    """Return the text with up to `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Covers nulls in every column, empty, blank and very long texts, unusual whitespace,
# and a duplicate row.
EDGE_CASE_DOCUMENTS = [
    (-5, None, "web"),
    (1001, "", "web"),
    (1002, " \t\r\n\v\f ", None),
    (1003, "One", "books"),
    (1004, "\xc4PFEL\xa0und\x1cBirnen\x85 \N{GRINNING FACE} \x00 zwei", "B\xfccher"),
    (1005, generate_text(9001, 70_000), "books"),
    (1006, generate_text(9002, 60), None),
    (1006, generate_text(9002, 60), None),
    (None, generate_text(9003, 60), "web"),
    (None, None, None),
    (2**62, generate_text(9004, 30).replace(" ", "\n"), "web"),
]
