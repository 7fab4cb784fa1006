"""Digests for verifying the integrity of turns and loss masks in formatted conversations."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ownershift.llm.chat import extract_loss_text, parse_turns

_ROWS_PER_BATCH = 4096
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def _digest_conversation(
    conv_id: int | None, segments: Iterable[dict[str, Any]]
) -> dict[str, Any]:
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for segment in segments:
        turns_hash.update(segment["turns"])
        loss_hash.update(segment["loss"])
        for name in totals:
            totals[name] += segment[name]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | totals | digests


def _digest_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    segments = (row.as_py() for batch in batches for row in batch.to_struct_array())
    digests = (
        _digest_conversation(*group)
        for group in groupby(segments, key=lambda row: row["conv_id"])
    )
    for rows in batched(digests, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows), _DIGESTS_SCHEMA)


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse ``format_conversations`` output and compute digests and counts per conversation.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask. Segments
    are hashed incrementally, so a full conversation never needs to fit in memory.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    text = F.col("text")
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    turns = parse_turns(text, F.col("continued_role"))
    parsed_df = sorted_df.withColumns(
        {"turns": turns, "loss": extract_loss_text(text, F.col("loss_spans"))}
    )
    segments = parsed_df.select(
        F.col("conv_id").cast("long"),
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", serialize_turn), "")
        .cast("binary")
        .alias("turns"),
        F.length("loss").alias("loss_chars"),
        F.col("loss").cast("binary"),
        F.length(text).alias("formatted_chars"),
    )
    return segments.mapInArrow(
        _digest_sorted_batches, from_arrow_schema(_DIGESTS_SCHEMA)
    )
