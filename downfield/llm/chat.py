"""Format conversations with any chat template and compute the spans needed for loss masking.

A template is treated as an opaque function from a list of turns to a string. Rendering turns
incrementally and comparing successive outputs gives each turn's span, or shows that the template
rewrote earlier turns. Rendering a turn with two different placeholders locates its content.
"""

import bisect
import itertools
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from downfield.llm.tables import staged
from downfield.llm.words import null_to_empty
from downfield.llm.workers import SLICE_BYTES, rows_to_batch, iter_rows
from downfield.operators.joins import null_safe_join

Span = tuple[int, int]


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]

_SPAN_SCHEMA = "struct<start: bigint, end: bigint>"
_FORMATTED_SCHEMA = f"""
    first_turn bigint, part int, text string,
    turns array<struct<role: string, whole: {_SPAN_SCHEMA}, said: {_SPAN_SCHEMA}>>,
    loss_spans array<{_SPAN_SCHEMA}>, rewrites_history boolean
"""
_TURN_PATTERN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def chat_markup(turns: Sequence[Turn]) -> str:
    """Render turns as ChatML, escaping roles and content so they cannot inject turn delimiters."""
    escaped_turns = (
        (escape_markup(role).replace("\n", "\\n"), escape_markup(text))
        for role, text in turns
    )
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in escaped_turns
    )


def escape_markup(text: str) -> str:
    """Double existing backslashes and insert a backslash inside every `<|`."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Reverse the escaping that `chat_markup` applies to a role or text."""
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)


def parse_chat_markup(text: str) -> list[Turn]:
    """Parse the output of `chat_markup` back into turns."""
    return [Turn(*map(unescape, turn)) for turn in _TURN_PATTERN.findall(text)]


def format_conversations(
    conversations: DataFrame,
    template: Template = chat_markup,
    trained_roles: Collection[str] = ("assistant",),
    window_turns: int = 128,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` into one row per conversation.

    Each output row has the rendered `text`, the `loss_spans` covering content from `trained_roles`,
    and a `turns` array with each turn's full span (`whole`) and content span (`said`). Offsets are
    in code points. If the template rewrites earlier turns (`rewrites_history`), full spans are null
    and content is located in the final text. Content that the template omits has a null span.

    Conversations with at most `window_turns` turns are rendered in one row with `is_whole` set,
    regardless of turn numbering. Longer ones are split into windows of that many turn numbers and
    distributed across tasks. Each window is rendered independently as its own row. Sort by
    `first_turn` (nulls last), then `part`, to restore their order.

    Null turn numbers sort last. Turns with duplicate numbers are all kept, ordered by role, then
    text. A null role or text is treated as empty, and rows with a null `conv_id` form a single
    conversation.
    """
    if window_turns < 1:
        raise ValueError("A window must hold at least one turn")
    turns_df = conversations.select(
        "conv_id",
        col("turn").cast("bigint"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    schema = StructType(
        [turns_df.schema["conv_id"], *StructType.fromDDL(_FORMATTED_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_chars = [], 0
        for conv_id, first_turn, part, turns in _iter_turn_windows(
            iter_rows(batches), window_turns
        ):
            text, spans, rewrites_history = locate_turns(template, turns)
            turn_spans = [
                (turn.role, *span_pair) for turn, span_pair in zip(turns, spans)
            ]
            loss_spans = [
                span for role, _, span in turn_spans if span and role in trained_roles
            ]
            buffered_rows.append(
                (
                    conv_id,
                    first_turn,
                    part,
                    text,
                    turn_spans,
                    loss_spans,
                    rewrites_history,
                )
            )
            buffered_chars += len(text)
            if buffered_chars > SLICE_BYTES:
                yield rows_to_batch(buffered_rows, arrow_schema)
                buffered_rows, buffered_chars = [], 0
        yield rows_to_batch(buffered_rows, arrow_schema)

    def render_windows(df: DataFrame, window_id: Column) -> DataFrame:
        keys = ("conv_id", "window")
        message_cols = ("role", "text")
        partitioned_df = (
            df.withColumn("window", window_id)
            .select(*keys, "turn", *message_cols)
            .repartition(*keys)
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            *keys, asc_nulls_last("turn"), *message_cols
        )
        return sorted_df.mapInArrow(render_batches, schema)

    turn_counts_df = turns_df.groupBy("conv_id").count()
    long_ids_df = staged(
        turn_counts_df.where(col("count") > window_turns).select("conv_id")
    )
    short_df, long_df = (
        null_safe_join(turns_df, long_ids_df, ["conv_id"], how)
        for how in ("anti", "semi")
    )
    whole_df = render_windows(short_df, lit(0)).withColumn("is_whole", lit(True))
    split_df = render_windows(long_df, expr(f"turn div {window_turns}")).withColumn(
        "is_whole", lit(False)
    )
    return whole_df.unionByName(split_df)


def _iter_turn_windows(rows: Iterator[tuple], size: int) -> Iterator[tuple]:
    """Group sorted turns by window, splitting any that exceed `size` due to duplicate numbers."""
    for (conv_id, _), window_rows in itertools.groupby(rows, key=lambda row: row[:2]):
        for part in itertools.count():
            if not (part_rows := list(itertools.islice(window_rows, size))):
                break
            yield conv_id, part_rows[0][2], part, [Turn(*row[3:]) for row in part_rows]


def locate_turns(
    template: Template, turns: Sequence[Turn]
) -> tuple[str, list[tuple[Span | None, Span | None]], bool]:
    """Return the rendered text, each turn's full and content spans, and a history-rewrite flag."""
    rendered, spans = "", []
    for num_turns in range(1, len(turns) + 1):
        previous = rendered
        rendered = template(turns[:num_turns])
        if not rendered.startswith(previous):
            final_text = template(turns)
            content_span = (
                _locate_text(template, turns, index, final_text)
                for index in range(len(turns))
            )
            return final_text, [(None, span) for span in content_span], True
        content_span = _locate_text(
            template, turns[:num_turns], num_turns - 1, rendered
        )
        spans.append(((len(previous), len(rendered)), content_span))
    return rendered, spans, False


def _locate_text(
    template: Template, turns: Sequence[Turn], index: int, rendered: str
) -> Span | None:
    """Find a turn's content span from the prefix and suffix that do not depend on its content."""
    rendered_a, rendered_b = (
        template(
            [*turns[:index], Turn(turns[index].role, placeholder), *turns[index + 1 :]]
        )
        for placeholder in "AB"
    )
    if rendered_a == rendered_b:
        return None
    prefix = rendered_a[: _common_prefix_length(rendered_a, rendered_b)]
    suffix = rendered_a[
        len(rendered_a)
        - _common_prefix_length(
            rendered_a[len(prefix) :][::-1], rendered_b[len(prefix) :][::-1]
        ) :
    ]
    affixes_match = rendered.startswith(prefix) and rendered.endswith(
        suffix, len(prefix)
    )
    return (len(prefix), len(rendered) - len(suffix)) if affixes_match else None


def _common_prefix_length(left: str, right: str) -> int:
    lengths = range(1, min(len(left), len(right)) + 1)
    return bisect.bisect_left(
        lengths, True, key=lambda end: not left.startswith(right[:end])
    )
