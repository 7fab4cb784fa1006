"""Pack tokenized documents into training sequences using best-fit vector bin packing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownershift.errors import InvalidArgument
from ownershift.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from ownershift.llm.tokens import TEXT_BYTES_PER_CALL, broadcast_encoder

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Skew threshold: if one id's rows exceed this fraction of a shard, shard by row position instead.
_MAX_SHARE_OF_ONE_ID = 1 / 8

# Maximum number of shards whose underfilled sequences are repacked together.
_MAX_POOLED = 8


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits on tokens, document pieces and attention cost.

    Attention stays within a piece, so a piece costs the square of its length. The attention limit
    defaults to the cost of one full-length piece. ``weights`` sets the relative importance of the
    three dimensions when choosing among the sequences that a piece fits into.
    """

    tokens: int = 4096
    documents: int = 512
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def vector(self) -> np.ndarray:
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention], np.int64)

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.vector()[2]))


def pack_best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """Assign each piece, in order, to the sequence that minimises the weighted residual norm.

    Only sequences with capacity in all three dimensions are candidates, and ties go to the oldest.
    If there is no candidate, a new sequence is opened.
    """
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)[:, :, None]
    scale = (np.array(capacity.weights) / capacity.vector())[:, None]
    remaining = np.repeat(capacity.vector()[:, None], len(lengths), axis=1)
    assignments = np.empty(len(lengths), np.int64)
    n_sequences = 0
    for piece_idx, demand in enumerate(demands):
        candidates = (remaining[:, :n_sequences] >= demand).all(axis=0).nonzero()[0]
        if len(candidates):
            residual = (remaining.take(candidates, axis=1) - demand) * scale
            best = candidates[(residual * residual).sum(axis=0).argmin()]
        else:
            best, n_sequences = n_sequences, n_sequences + 1
        remaining[:, best] -= demand[:, 0]
        assignments[piece_idx] = best
    return assignments


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of up to ``max_length`` tokens."""
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, TEXT_BYTES_PER_CALL):
            ids, doc_bounds = encoder().encode(batch["text"], end_id)
            piece_counts = -(-np.diff(doc_bounds) // max_length)
            row_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_bounds = np.append(
                doc_bounds[row_idx] + piece_idx * max_length, len(ids)
            )
            columns = {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * max_length,
                "length": np.diff(piece_bounds),
                "ids": to_binary_array(ids, piece_bounds),
            }
            yield pa.record_batch(columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, _PIECES_SCHEMA
    )


def _assign_shards(
    pieces: DataFrame, docs: DataFrame, max_length: int, shard_size: int
) -> tuple[DataFrame, int]:
    """Add a ``shard`` column, targeting ``shard_size`` pieces each, and return the shard count too."""
    # A text's byte length is an upper bound on its token count.
    max_pieces = 1 + F.coalesce(F.floor(F.octet_length("text") / max_length), F.lit(0))
    id_counts = docs.groupBy("doc_id").agg(
        F.sum(max_pieces).alias("pieces"), F.count("*").alias("rows")
    )
    total_pieces, max_rows_per_id = (
        n or 0 for n in id_counts.agg(F.sum("pieces"), F.max("rows")).first()
    )
    n_shards = total_pieces // shard_size + 1
    shard_key = ["doc_id", "piece", "ids"]
    if max_rows_per_id > max(shard_size * _MAX_SHARE_OF_ONE_ID, 1):
        # Duplicate pieces differ only by row position. Sort to keep positions stable on task retry.
        pieces = pieces.sortWithinPartitions(shard_key)
        shard_key = [F.monotonically_increasing_id()]
    return (
        pieces.withColumn("shard", F.pmod(F.xxhash64(*shard_key), F.lit(n_shards))),
        n_shards,
    )


def _assign_sequences(
    pieces: pa.Table, capacity: Capacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence and offset.

    Any existing assignment is kept unless repacking uses fewer sequences.
    """
    tiebreakers = [(name, "ascending") for name in ("doc_id", "piece", "ids")]
    order = pc.sort_indices(pieces, [("length", "descending"), *tiebreakers]).to_numpy()
    lengths = pieces["length"].to_numpy()
    sequence, offset = np.empty((2, len(lengths)), np.int64)
    sequence[order] = pack_best_fit(lengths[order], capacity)
    if "sequence_id" in pieces.column_names:
        prev_assignments = np.unique(
            pieces["sequence_id"].to_numpy(), return_inverse=True
        )[1]
        sequence = min(prev_assignments, sequence, key=np.max)
    order = order[np.argsort(sequence[order], kind="stable")]
    shard_offsets = lengths_to_offsets(lengths[order])[:-1]
    offset[order] = (
        shard_offsets - shard_offsets[np.searchsorted(sequence[order], sequence[order])]
    )
    return sequence, offset


def _select_pieces_to_repack(
    lengths: np.ndarray, sequence: np.ndarray, capacity: Capacity, max_pieces: int
) -> np.ndarray:
    """Return a mask of up to ``max_pieces`` pieces from the least utilised non-full sequences."""
    used = np.stack([np.bincount(sequence, lengths**power) for power in (1, 0, 2)])
    fill_ratio = (used / capacity.vector()[:, None]).max(axis=0)
    order = np.argsort(fill_ratio, kind="stable")
    return np.isin(
        sequence,
        order[(fill_ratio[order] < 1) & (used[1, order].cumsum() <= max_pieces)],
    )


def _pack_shards(
    sharded: DataFrame,
    capacity: Capacity,
    base_id: int,
    id_step: int,
    repack_limit: int,
) -> DataFrame:
    """Pack each shard, numbering its sequences from ``base_id + shard`` in steps of ``id_step``."""

    def pack_shard(shard: tuple[pa.Scalar], pieces: pa.Table) -> pa.Table:
        sequence, offset = _assign_sequences(pieces, capacity)
        assignment_columns = {
            "sequence_id": sequence * id_step + base_id + shard[0].as_py(),
            "offset": offset,
            "is_loose": _select_pieces_to_repack(
                pieces["length"].to_numpy(), sequence, capacity, repack_limit
            ),
        }
        return pa.table(
            dict(zip(pieces.column_names, pieces.columns)) | assignment_columns
        )

    schema = (
        f"{_PIECES_SCHEMA}, shard long, sequence_id long, offset long, is_loose boolean"
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: Capacity = Capacity(),
    pieces_per_shard: int = 4096,
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and ``offset`` in that sequence.

    Each row also has ``doc_id``, the ``piece`` index, ``start`` in the document, ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). A document is split only if it does not fit in
    an empty sequence. Pieces are hash-partitioned into shards of at most about
    ``pieces_per_shard``, and each shard is packed longest first, with ties broken by id.

    Adjacent shards then merge the pieces of their least utilised sequences into a new shard of the
    same size, each with an equal quota. That shard is repacked, and this repeats until one shard
    remains. The quota fits any single sequence if ``pieces_per_shard`` is at least twice
    ``capacity.documents``.

    A null or empty text produces only ``end_id``. Duplicate rows are all packed, and heavily
    duplicated rows are distributed across shards like any others. Other columns are not returned.
    """
    if capacity.vector().min() < 1:
        raise InvalidArgument("a sequence must have room for at least one token")
    pieces = tokenize_and_split(docs, tokenizer_path, end_id, capacity.longest_piece)
    sharded, n_shards = _assign_shards(
        pieces, docs, capacity.longest_piece, pieces_per_shard
    )
    fan_in = min(max(pieces_per_shard // capacity.documents, 2), _MAX_POOLED)
    shard_counts = [n_shards]
    while shard_counts[-1] > 1:
        shard_counts.append(math.ceil(shard_counts[-1] / fan_in))

    # Both branches of a level reuse one shuffle, which avoids retokenizing without staging.
    finalised = []
    repack_limit = pieces_per_shard // fan_in
    for level, count in enumerate(shard_counts):
        packed = _pack_shards(
            sharded,
            capacity,
            sum(shard_counts[:level]),
            sum(shard_counts),
            repack_limit,
        )
        finalised.append(packed.where("NOT is_loose") if count > 1 else packed)
        sharded = packed.where("is_loose").withColumn(
            "shard", F.floor(F.col("shard") / fan_in)
        )
    return reduce(DataFrame.union, finalised).drop("shard", "is_loose")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Group ``pack_documents`` output into a row per sequence, with ``ids`` and piece ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    grouped = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return grouped.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )
