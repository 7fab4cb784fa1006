"""Tests that token IDs round-trip through rANS files and corruption is detected."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from ownershift import InvalidArgument
from ownershift.llm import queries
from ownershift.llm.rans import Coder, normalize_frequencies
from ownershift.llm.token_files import read_token_files, write_token_files
from ownershift.llm.tokens import get_tokenizer_path
from ownershift.session import scoped_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import collect_rows, read_stored_rows


@pytest.fixture(scope="module")
def tokenizer_path():
    return get_tokenizer_path(queries.FILE_TOKENIZER)


def encode_token_bytes(texts, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array(encoding.ids + [2], "<u4").tobytes() for encoding in encodings]


@pytest.mark.parametrize("count", [0, 1, 511, 513, 100_003, 1_100_000])
def test_blocks_round_trip_and_compress_near_entropy_bound(count):
    symbols = np.minimum(np.random.default_rng(count).zipf(1.3, count), 70_000) - 1
    counts = np.bincount(symbols, minlength=70_000)
    coder = Coder(normalize_frequencies(counts))
    block = coder.encode(symbols)
    assert np.array_equal(coder.decode(block, count), symbols)
    assert len(block) <= 1.03 * -np.log2(counts[symbols] / max(count, 1)).sum() / 8 + 24


def test_single_symbol_round_trips_and_unknown_symbol_is_rejected():
    coder = Coder(normalize_frequencies(np.array([0, 9])))
    assert coder.decode(coder.encode(np.ones(300, int)), 300).tolist() == [1] * 300
    with pytest.raises(ValueError, match="missing"):
        coder.encode(np.zeros(1, int))


def test_edge_case_rows_round_trip_in_id_order_across_files(
    spark, tokenizer_path, tmp_path
):
    output_dir = tmp_path / "token files"
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with scoped_settings(spark, small_partition_conf):
        write_token_files(
            create_edge_case_documents(spark),
            str(output_dir),
            tokenizer_path,
            2,
            block_tokens=200,
        )
    stored_rows = collect_rows(
        read_token_files(spark, str(output_dir)).orderBy("start")
    )
    doc_ids, texts, *_ = zip(*EDGE_CASE_ROWS)
    expected = Counter(zip(doc_ids, encode_token_bytes(texts, tokenizer_path)))
    assert Counter((row["doc_id"], row["ids"]) for row in stored_rows) == expected
    assert [row["doc_id"] for row in stored_rows] == [None, *sorted(doc_ids[:-1])]
    end_offsets = np.cumsum([row["n_tokens"] for row in stored_rows]).tolist()
    assert [row["start"] for row in stored_rows] == [0, *end_offsets[:-1]]

    index_df = spark.read.parquet(str(output_dir / "index.parquet"))
    assert (
        index_df.orderBy("file", "offset").collect()
        == index_df.orderBy("start").collect()
    )
    assert 1 < len(list(output_dir.glob("data/*.rans"))) < index_df.count()


def test_duplicate_rows_are_written_by_multiple_tasks(spark, tokenizer_path, tmp_path):
    docs = spark.range(600, numPartitions=6).selectExpr(
        "1 AS doc_id", "'the same' AS text"
    )
    output_dir, (ids,) = tmp_path / "tokens", encode_token_bytes(
        ["the same"], tokenizer_path
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(docs, str(output_dir), tokenizer_path, 2)
    expected = [(1, n * len(ids) // 4, len(ids) // 4, ids) for n in range(600)]
    assert sorted(read_token_files(spark, str(output_dir)).collect()) == expected
    assert len(list(output_dir.glob("data/*.rans"))) > 1


def test_rejects_existing_output_dir_and_corrupt_block(spark, tokenizer_path, tmp_path):
    docs = documents(spark, [(1, generate_text(1, 100))])
    output_dir = tmp_path / "tokens"
    write_token_files(docs, str(output_dir), tokenizer_path, 2)
    with pytest.raises(InvalidArgument, match="exists"):
        write_token_files(docs, str(output_dir), tokenizer_path, 2)
    (data_file,) = output_dir.glob("data/*.rans")
    # Simulate corruption by flipping a bit in the last byte.
    data_file.write_bytes(
        data_file.read_bytes()[:-1] + bytes([data_file.read_bytes()[-1] ^ 1])
    )
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(output_dir)).collect()


def test_query_matches_reference_tokenizer(spark, sample_dir, tokenizer_path):
    docs = sorted(
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    )
    expected, start = [], 0
    for (doc_id, _), ids in zip(
        docs, encode_token_bytes([text for _, text in docs], tokenizer_path)
    ):
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(queries.token_files(spark, sample_dir).collect()) == expected
