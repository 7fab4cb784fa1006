"""Format conversations and loss masks for chat training using only native Spark expressions.

Each template block is ``<turn>ROLE<text>TEXT</turn>`` followed by a newline. Consecutive turns with
the same role are merged into one block, with their texts separated by ``<next>``. Markers inside a
role or text are escaped with a backslash after the ``<``, which prevents turn injection and is
always reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.distributed.ordering import add_row_number
from ownershift.errors import InvalidArgument
from ownershift.llm.documents import text_or_empty

OPEN = "<turn>"
TEXT = "<text>"
NEXT = "<next>"
CLOSE = "</turn>\n"

# Matches the part of a marker after ``<``, with any number of escape backslashes.
_MARKER_TAIL = r"(\\*(?:turn|text|next|/turn)>)"
_BLOCKS_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, f"<{_MARKER_TAIL}", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_MARKER_TAIL}", "<$1")


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge sorted turns into blocks of consecutive texts with the same role."""

    def add_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        texts = F.array(turn["text"])
        merged_block = last_block.withField(
            "texts", F.concat(last_block["texts"], texts)
        )
        merged = F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(merged_block))
        appended = F.array_append(
            blocks, F.struct(turn["role"].alias("role"), texts.alias("texts"))
        )
        return F.when(last_block["role"] == turn["role"], merged).otherwise(appended)

    return F.aggregate(turns, F.array().cast(_BLOCKS_TYPE), add_turn)


def _format_unclosed_block(block: Column) -> Column:
    texts = F.array_join(block["texts"], NEXT)
    return F.concat(F.lit(OPEN), block["role"], F.lit(TEXT), texts)


def _loss_spans(blocks: Column, loss_role: str, start_offset: Column) -> Column:
    """Return the code point spans of ``loss_role`` texts, for blocks starting at ``start_offset``."""

    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("at"), spans.alias("spans"))

    def scan_block(block_acc: Column, block: Column) -> Column:
        def scan_text(acc: Column, text: Column) -> Column:
            span = F.struct(acc["at"].alias("start"), F.length(text).alias("length"))
            is_loss_role = block["role"] == escape(F.lit(loss_role))
            spans = F.when(is_loss_role, F.concat(acc["spans"], F.array(span)))
            return make_state(
                acc["at"] + F.length(text) + len(NEXT), spans.otherwise(acc["spans"])
            )

        def close_block(acc: Column) -> Column:
            return make_state(acc["at"] - len(NEXT) + len(CLOSE), acc["spans"])

        text_offset = block_acc["at"] + len(OPEN) + F.length(block["role"]) + len(TEXT)
        return F.aggregate(
            block["texts"],
            make_state(text_offset, block_acc["spans"]),
            scan_text,
            close_block,
        )

    return F.aggregate(
        blocks, make_state(start_offset, F.array().cast(_SPANS_TYPE)), scan_block
    )["spans"]


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", turns_per_segment: int = 1024
) -> DataFrame:
    """Render rows ``(conv_id, turn, role, text)`` as ``(conv_id, segment, text, loss_spans)``.

    Each conversation produces one row with ``segment`` 0. Conversations longer than
    ``turns_per_segment`` turns are split across multiple rows so no task has to hold one in full;
    concatenating their texts gives the complete conversation. If a block continues from the
    previous segment, the text starts with ``<next>`` and the additional ``continued_role`` column
    (otherwise null) holds its role. ``loss_spans`` cover the ``loss_role`` texts, excluding markers.

    Null roles and texts are treated as empty, null ``turn`` values sort last, and rows with a null
    ``conv_id`` form one conversation. Ties on ``turn`` are broken by role, then text. Duplicate
    rows are kept as separate turns. Other input columns are dropped.
    """
    if turns_per_segment < 1:
        raise InvalidArgument("turns_per_segment must be at least 1")
    normalized = turns.select(
        "conv_id",
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    numbered = add_row_number(
        normalized, ["conv_id"], ["is_unnumbered", "turn", "role", "text"]
    )
    prev_turn_segment, turn_segment, next_turn_segment = (
        F.floor(F.greatest(F.col("position") - offset, F.lit(0)) / turns_per_segment)
        for offset in (2, 1, 0)
    )
    # Replicate boundary turns to the adjacent segment, which uses only their role.
    target_segments = F.explode(
        F.array_distinct(F.array(prev_turn_segment, turn_segment, next_turn_segment))
    ).alias("segment")
    segment = F.col("segment")
    role = F.col("role")
    blocks = F.col("blocks")
    turn = F.struct(
        "position", *(escape(F.col(name)).alias(name) for name in ("role", "text"))
    )
    segments = (
        numbered.select("*", target_segments)
        .groupBy("conv_id", "segment")
        .agg(
            _merge_adjacent_turns(
                F.sort_array(F.collect_list(F.when(turn_segment == segment, turn)))
            ).alias("blocks"),
            F.max(F.when(turn_segment < segment, role)).alias("role_before"),
            F.max(F.when(turn_segment > segment, role)).alias("role_after"),
        )
        .where(F.size(blocks) > 0)
    )
    first_role, last_role = (
        F.try_element_at(blocks, F.lit(index))["role"] for index in (1, -1)
    )
    is_continued = first_role == escape(F.col("role_before"))
    continues_in_next = last_role == escape(F.col("role_after"))
    prefix = F.when(is_continued, NEXT).otherwise("")
    skip_chars = F.when(
        is_continued, len(OPEN) + F.length(first_role) + len(TEXT)
    ).otherwise(0)
    body = F.array_join(F.transform(blocks, _format_unclosed_block), CLOSE)
    text = F.concat(
        prefix,
        F.substr(body, skip_chars + 1),
        F.when(continues_in_next, "").otherwise(CLOSE),
    )
    return segments.select(
        "conv_id",
        "segment",
        text.alias("text"),
        _loss_spans(blocks, loss_role, F.length(prefix) - skip_chars).alias(
            "loss_spans"
        ),
        F.when(is_continued, F.col("role_before")).alias("continued_role"),
    )


def parse_turns(text: Column, continued_role: Column | None = None) -> Column:
    """Parse formatted text back into its original, unmerged ``(role, text)`` turns.

    Turns in a block continued from a previous segment are assigned ``continued_role``.
    """
    inherited_role = (
        F.lit(None).cast("string") if continued_role is None else continued_role
    )

    def parse_block(block: Column) -> Column:
        is_continued = block.startswith(NEXT)
        header_role = unescape(
            F.substring_index(block, TEXT, 1).substr(len(OPEN) + 1, 2**31 - 1)
        )
        role = F.when(is_continued, inherited_role).otherwise(header_role)
        continued_body = block.substr(len(NEXT) + 1, 2**31 - 1)
        body = F.when(is_continued, continued_body).otherwise(
            F.substring_index(block, TEXT, -1)
        )
        texts = F.transform(F.split(body, NEXT), unescape)
        return F.transform(
            texts, lambda x: F.struct(role.alias("role"), x.alias("text"))
        )

    return F.flatten(F.transform(F.array_remove(F.split(text, CLOSE), ""), parse_block))


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by ``loss_spans``."""
    parts = F.transform(
        loss_spans, lambda s: unescape(text.substr(s["start"] + 1, s["length"]))
    )
    return F.array_join(parts, "")
