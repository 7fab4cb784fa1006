"""Tests that each token is packed exactly once, within capacity and with little unused space."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ownershift.llm import queries
from ownershift.llm.packing import (
    Capacity,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from ownershift.llm.tokens import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import collect_as_dict, collect_rows


def validate_and_group_sequences(pieces, capacity):
    """Group pieces by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        previous_pieces = sequences[piece["sequence_id"]]
        assert piece["offset"] == sum(
            previous["length"] for previous in previous_pieces
        )
        previous_pieces.append(piece)
    for sequence_pieces in sequences.values():
        lengths = np.array([piece["length"] for piece in sequence_pieces])
        assert (
            [lengths.sum(), len(lengths), lengths @ lengths] <= capacity.vector()
        ).all()
    return sequences


@pytest.mark.parametrize(
    ("capacity", "lengths", "expected"),
    [
        (Capacity(10), [7, 8, 2, 3], [0, 1, 1, 0]),
        (Capacity(10), [6, 6, 4, 4], [0, 1, 0, 1]),
        (Capacity(10, documents=2), [1, 1, 1], [0, 0, 1]),
        (Capacity(10, attention=40), [5, 5, 3, 3], [0, 1, 0, 1]),
        (Capacity(20, 4, weights=(1, 0, 0)), [18, 9, 8, 1], [0, 1, 1, 0]),
        (Capacity(20, 4, weights=(1, 1, 0)), [18, 9, 8, 1], [0, 1, 1, 1]),
    ],
)
def test_best_fit_matches_hand_computed_assignments(capacity, lengths, expected):
    assert pack_best_fit(np.array(lengths), capacity).tolist() == expected


def test_edge_case_rows_are_split_and_packed_without_token_loss(spark):
    path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    capacity = Capacity(1024, 3, 900**2)
    pieces = collect_rows(
        pack_documents(
            create_edge_case_documents(spark), path, 1, capacity, pieces_per_shard=500
        )
    )
    expected = Counter()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        for piece_idx, start in enumerate(range(0, len(ids), 900)):
            expected[doc_id, piece_idx, start, ids[start : start + 900].tobytes()] += 1
    assert (
        Counter((p["doc_id"], p["piece"], p["start"], p["ids"]) for p in pieces)
        == expected
    )
    assert all(len(piece["ids"]) == 4 * piece["length"] for piece in pieces)
    assert validate_and_group_sequences(pieces, capacity)


def test_sequences_concatenate_pieces_in_order_regardless_of_partitioning(spark):
    rows = [(n, generate_text(n, n % 7)) for n in range(60)]
    capacity = Capacity(32)
    path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    packed_df = pack_documents(documents(spark, rows), path, 1, capacity)
    repacked_df = pack_documents(
        documents(spark, rows[::-1], partitions=1), path, 1, capacity
    )
    expected = {
        sequence_id: b"".join(piece["ids"] for piece in pieces)
        for sequence_id, pieces in validate_and_group_sequences(
            collect_rows(packed_df), capacity
        ).items()
    }
    assert (
        collect_as_dict(assemble_sequences(repacked_df), "sequence_id", "ids")
        == expected
    )


def test_query_sequence_count_is_near_optimal(spark, sample_dir):
    pieces = collect_rows(queries.best_fit_packing(spark, sample_dir))
    min_sequences = math.ceil(sum(piece["length"] for piece in pieces) / 4096)
    assert (
        min_sequences
        <= len(validate_and_group_sequences(pieces, Capacity()))
        <= min_sequences + 1
    )


def test_merges_underfilled_sequences_across_shards(spark):
    rows = [(n, generate_text(n, n % 9)) for n in range(1500)]
    capacity = Capacity(64, documents=64)
    path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    pieces = collect_rows(
        pack_documents(documents(spark, rows), path, 1, capacity, 192)
    )
    assert sorted(piece["doc_id"] for piece in pieces) == list(range(1500))
    min_sequences = math.ceil(sum(piece["length"] for piece in pieces) / 64)
    assert (
        min_sequences
        <= len(validate_and_group_sequences(pieces, capacity))
        <= min_sequences + 1
    )


def test_duplicate_rows_do_not_cause_shard_skew(spark):
    docs = spark.range(2000, numPartitions=2).selectExpr(
        "bigint(NULL) AS doc_id", "'' AS text"
    )
    large_capacity = Capacity(documents=4096)
    packed_df = pack_documents(
        docs, get_tokenizer_path(queries.PACKING_TOKENIZER), 1, large_capacity, 100
    )
    # Each shard fits in a single sequence.
    sizes = [row["count"] for row in packed_df.groupBy("sequence_id").count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 150
