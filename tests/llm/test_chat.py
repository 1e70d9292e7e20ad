"""Tests for chat formatting. All conversations in this file are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from downfield.llm.chat import (
    Turn,
    chat_markup,
    format_conversations,
    locate_turns,
    parse_chat_markup,
    unescape,
)
from downfield.llm.queries import chat_digests

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SAMPLE_CONVERSATION = [
    Turn("user", " A? "),
    Turn("assistant", "<think>hm</think>B"),
    Turn("user", "B"),
    Turn("assistant", "<think>so</think>A"),
]

FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<",
    "|",
    ">",
    "\\",
    "n",
    "\n",
    "A",
    "B",
    "\xe9",
]
edge_case_text = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def slice_span(text: str, span) -> str | None:
    return span and text[span[0] : span[1]]


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None)
@given(st.lists(st.builds(Turn, edge_case_text, edge_case_text), max_size=6))
def test_arbitrary_turns_round_trip_with_exact_spans(turns):
    text, spans, rewrites_history = locate_turns(chat_markup, turns)

    assert parse_chat_markup(text) == turns and not rewrites_history
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == len(turns)
    assert [slice_span(text, turn_span) for turn_span, _ in spans] == [
        chat_markup([turn]) for turn in turns
    ]
    assert [unescape(slice_span(text, content_span)) for _, content_span in spans] == [
        turn.text for turn in turns
    ]


def test_locates_turns_in_custom_template_with_preamble_and_trimming():
    def template(turns):
        return "Rules." + "".join(
            f"\n[{role.upper()}] {text.strip()}." for role, text in turns
        )

    text, spans, rewrites_history = locate_turns(
        template, SAMPLE_CONVERSATION[:1] + SAMPLE_CONVERSATION[2:3]
    )

    assert not rewrites_history
    assert [
        [slice_span(text, span) for span in turn_spans] for turn_spans in spans
    ] == [
        ["Rules.\n[USER] A?.", "A?"],
        ["\n[USER] B.", "B"],
    ]


def forgets_thoughts(turns):
    history = [re.sub("<think>.*</think>", "", text) for _, text in turns[:-1]]
    return "|".join([*history, turns[-1].text])


@pytest.mark.parametrize(
    "template, expected",
    [
        (forgets_thoughts, [" A? ", "B", "B", "<think>so</think>A"]),
        (
            lambda turns: chat_markup(turns) + "END",
            [turn.text for turn in SAMPLE_CONVERSATION],
        ),
        (
            lambda turns: chat_markup(turns[-2:]),
            [None, None, "B", "<think>so</think>A"],
        ),
    ],
)
def test_detects_templates_that_rewrite_history(template, expected):
    text, spans, rewrites_history = locate_turns(template, SAMPLE_CONVERSATION)

    assert rewrites_history and text == template(SAMPLE_CONVERSATION)
    assert [slice_span(text, content_span) for _, content_span in spans] == expected


def test_loss_mask_uses_final_text_when_template_rewrites_history(table):
    turns_df = table(
        TURN_SCHEMA, *((1, i, *turn) for i, turn in enumerate(SAMPLE_CONVERSATION))
    )

    (row,) = format_conversations(
        turns_df, lambda turns: chat_markup(turns[-2:])
    ).collect()

    assert row.rewrites_history
    assert [slice_span(row.text, span) for span in row.loss_spans] == [
        "<think>so</think>A"
    ]


def test_digests_handle_nulls_ties_and_duplicate_rows(table):
    long_text = "x\\" * 500_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 3, "assistant", "b"),
        (1, 3, "assistant", "a"),
    ]
    rows += [
        (1, 3, "assistant", "a"),
        (1, -2, None, None),
        (None, 0, "assistant", long_text),
    ]

    digests = {
        row[0]: row[1:5] for row in chat_digests(table(TURN_SCHEMA, *rows)).collect()
    }

    transcript = "\n\nassistant\na\nassistant\na\nassistant\nb\nassistant\nlast\n"
    assert digests == {
        1: (5, sha256_hex(transcript), 7, sha256_hex("aablast")),
        None: (
            1,
            sha256_hex(f"assistant\n{long_text}\n"),
            len(long_text),
            sha256_hex(long_text),
        ),
    }


@pytest.mark.parametrize(
    "numbers", [(126, 127, 128, 129), (-500, 0, 1000, 2**40), (0, 1, 2, None)], ids=str
)
def test_short_conversation_is_one_row_regardless_of_turn_numbering(table, numbers):
    turns_df = table(
        TURN_SCHEMA,
        *((1, number, *turn) for number, turn in zip(numbers, SAMPLE_CONVERSATION)),
    )

    (row,) = format_conversations(turns_df).collect()

    assert row.is_whole and row.text == chat_markup(SAMPLE_CONVERSATION)


def test_splits_only_conversations_longer_than_window(table):
    turn_counts = {1: 4, 2: 5, None: 5}
    rows = [
        (conv_id, i, "user", "hi")
        for conv_id, count in turn_counts.items()
        for i in range(count)
    ]

    windows_df = format_conversations(table(TURN_SCHEMA, *rows), window_turns=4)

    sizes_df = windows_df.orderBy("conv_id", "first_turn").select(
        "conv_id", F.size("turns"), "is_whole"
    )
    split_windows = [(None, 4, False), (None, 1, False), (2, 4, False), (2, 1, False)]
    assert sizes_df.collect() == [*split_windows[:2], (1, 4, True), *split_windows[2:]]
    with pytest.raises(ValueError, match="at least one turn"):
        format_conversations(table(TURN_SCHEMA, *rows), window_turns=0)


@pytest.mark.usefixtures("in_many_tasks")
def test_long_conversation_spans_partitions_and_preserves_all_turns(table):
    turns = [Turn(("user", "assistant")[i % 2], f"line {i}") for i in range(3000)]
    turns += [Turn("assistant", f"tied {i:03d}") for i in range(300)]
    turns_df = table(
        TURN_SCHEMA, *((7, min(i, 3000), *turn) for i, turn in enumerate(turns))
    )

    windows = (
        format_conversations(turns_df)
        .select(F.size("turns"), spark_partition_id())
        .collect()
    )
    (row,) = chat_digests(turns_df).collect()

    assert (
        max(size for size, _ in windows) == 128
        and len({partition_id for _, partition_id in windows}) > 4
    )
    assert row.turns_sha256 == sha256_hex(
        "".join(f"{role}\n{text}\n" for role, text in turns)
    )
    assert row.loss_sha256 == sha256_hex(
        "".join(text for role, text in turns if role == "assistant")
    )
    assert (row.n_turns, row.formatted_chars) == (3300, len(chat_markup(turns)))
