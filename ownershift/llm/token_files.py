"""Read and write token ids as compressed binary files whose blocks can be decoded in parallel.

A token folder contains:

* ``data/<start>-<attempt>.rans``: blocks of whole documents. Sorted by name, the files hold the
  corpus in ``doc_id`` order. ``start`` is the file's global token offset.
* ``frequencies.parquet``: the rANS frequency table for all blocks, computed over the whole corpus.
* ``index.parquet``: each block's file, byte range, ``start`` and document range. Spark commits it
  last, so it never lists files from failed task attempts, and a folder without it is incomplete.

A block consists of a header (magic, CRC-32 of the remaining bytes, document count), each document's
id and token count, and the rANS-encoded token ids. All integers are little-endian.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from ownershift.distributed.sizes import shuffle_partitions
from ownershift.errors import InvalidArgument
from ownershift.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    slice_text_batches,
)
from ownershift.llm.documents import stage_with_shuffle_cleanup
from ownershift.llm.rans import Coder, normalize_frequencies
from ownershift.llm.tokens import TEXT_BYTES_PER_CALL, broadcast_encoder
from ownershift.sources.files import HadoopPath

_MAGIC = b"RAN1"
_HEADER_BYTES = 8
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_no_id", "?"), ("n_tokens", "<u4")])

_FREQUENCIES_SCHEMA = "id long, frequency long"
_INDEX_SCHEMA = (
    "file string, offset long, size long, start long, n_tokens long,"
    " first_doc_id long, last_doc_id long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TOKENIZED_SCHEMA = pa.schema(
    {"part": pa.int32()}
    | dict.fromkeys(("doc_id", "start", "n_tokens"), pa.int64())
    | {"ids": pa.binary()}
    | dict.fromkeys(("used", "counts"), pa.list_(pa.int64()))
)


def _id_type(vocab_size: int) -> np.dtype:
    return np.min_scalar_type(vocab_size - 1)


def _build_header(body: bytes | memoryview) -> bytes:
    return _MAGIC + zlib.crc32(body).to_bytes(4, "little")


def _pack_block(docs: pa.RecordBatch, id_type: np.dtype, coder: Coder) -> bytes:
    metadata = np.empty(len(docs), _DOCUMENT_DTYPE)
    metadata["doc_id"] = docs["doc_id"].fill_null(0).to_numpy()
    metadata["has_no_id"] = docs["doc_id"].is_null().to_numpy(zero_copy_only=False)
    metadata["n_tokens"] = docs["n_tokens"].to_numpy()
    ids = flatten_bytes(docs["ids"])[0].view(id_type)
    body = len(docs).to_bytes(4, "little") + metadata.tobytes() + coder.encode(ids)
    return _build_header(body) + body


def _unpack_block(block: bytes, start: int, coder: Coder) -> pa.RecordBatch:
    body = memoryview(block)[_HEADER_BYTES:]
    if block[:_HEADER_BYTES] != _build_header(body):
        raise ValueError(f"the block at token {start} is damaged")
    metadata = np.frombuffer(
        body, _DOCUMENT_DTYPE, int.from_bytes(body[:4], "little"), offset=4
    )
    offsets = lengths_to_offsets(metadata["n_tokens"])
    ids = coder.decode(body[4 + metadata.nbytes :], int(offsets[-1]))
    columns = {
        "doc_id": pa.array(
            metadata["doc_id"].copy(), mask=metadata["has_no_id"].copy()
        ),
        "start": start + offsets[:-1],
        "n_tokens": np.diff(offsets),
        "ids": to_binary_array(ids, offsets),
    }
    return pa.record_batch(columns)


def _tokenize_in_order(
    docs: DataFrame, tokenizer_path: str, end_id: int, vocab_size: int
) -> DataFrame:
    """Range-partition by ``doc_id``, tokenize once, and stage the result in shared storage.

    Each partition (``part``) has one row per document, with its token ``ids`` and partition-local
    ``start`` offset. An extra summary row holds the partition's distinct token ids (``used``) and
    their ``counts``, which avoids a separate counting pass.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_text_batches(batches, TEXT_BYTES_PER_CALL):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            packed_ids = to_binary_array(ids.astype(_id_type(vocab_size)), offsets)
            doc_columns = (
                batch["doc_id"],
                counts.sum() + offsets[:-1],
                np.diff(offsets),
                packed_ids,
            )
            null_summary = [pa.nulls(len(batch), pa.list_(pa.int64()))] * 2
            yield pa.record_batch(
                [batch["part"], *doc_columns, *null_summary], _TOKENIZED_SCHEMA
            )
            np.add.at(counts, ids, 1)
        if len(used_ids := np.flatnonzero(counts)):
            summary = {
                "part": batch["part"][0].as_py(),
                "used": used_ids,
                "counts": counts[used_ids],
            }
            yield pa.RecordBatch.from_pylist([summary], _TOKENIZED_SCHEMA)

    sort_keys = ["doc_id", F.hash("text")]
    # Salt with the source partition id so duplicate rows can be split across range partitions.
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("task")
    )
    sorted_texts = texts.repartitionByRange(*sort_keys, "task").sortWithinPartitions(
        *sort_keys
    )
    partitioned = sorted_texts.select(
        "doc_id", "text", F.spark_partition_id().alias("part")
    )
    return stage_with_shuffle_cleanup(
        partitioned.mapInArrow(tokenize_partition, from_arrow_schema(_TOKENIZED_SCHEMA))
    )


def _add_global_offsets(tokenized: DataFrame) -> DataFrame:
    """Return documents with a global ``start`` offset, collecting only one total per partition."""
    token_count = F.aggregate(
        "counts", F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    totals = (
        tokenized.dropna(subset="counts")
        .select("part", token_count)
        .toArrow()
        .sort_by("part")
    )
    partition_offsets = pa.table(
        {
            "part": totals["part"],
            "before": lengths_to_offsets(totals[1].to_numpy())[:-1],
        }
    )
    broadcast_offsets = F.broadcast(
        tokenized.sparkSession.createDataFrame(partition_offsets)
    )
    joined = tokenized.dropna(subset="start").join(broadcast_offsets, "part")
    return joined.selectExpr("doc_id", "before + start AS start", "n_tokens", "ids")


def _count_ids(tokenized: DataFrame, vocab_size: int) -> np.ndarray:
    """Count the occurrences of each token id across the corpus."""
    partition_counts = tokenized.select(F.inline(F.arrays_zip("used", "counts")))
    totals = partition_counts.groupBy("used").agg(F.sum("counts")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _group_into_blocks(
    batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Group documents into ``(run_id, block)`` pairs, where a run is a contiguous token range."""

    def iter_fragments() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        run_id, expected_start = 0, -1
        for batch in batches:
            starts = batch["start"].to_numpy()
            ends = starts + batch["n_tokens"].to_numpy()
            run_ids = run_id + np.cumsum(starts != np.append(expected_start, ends[:-1]))
            block_ids = starts // block_tokens
            start_rows = np.flatnonzero(
                np.diff(run_ids, prepend=-1) | np.diff(block_ids, prepend=-1)
            )
            for start_row, end_row in zip(start_rows, [*start_rows[1:], len(batch)]):
                yield (run_ids[start_row], block_ids[start_row]), batch[
                    start_row:end_row
                ]
            run_id, expected_start = run_ids[-1], ends[-1]

    for (run_id, _), fragments in groupby(
        iter_fragments(), key=lambda fragment: fragment[0]
    ):
        yield run_id, pa.concat_batches([docs for _, docs in fragments])


def _resolve_data_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        f"{uri.removeprefix('file:').replace('s3a:', 's3:', 1)}/data"
    )


def _write_file(
    uri: str, blocks: Iterator[pa.RecordBatch], id_type: np.dtype, coder: Coder
) -> pa.RecordBatch:
    """Write consecutive blocks to a file unique to this task attempt and return the index rows."""
    first_block = next(blocks)
    file_name = f"{first_block['start'][0].as_py():020d}-{uuid.uuid4().hex}.rans"
    fs, data_folder = _resolve_data_folder(uri)
    fs.create_dir(data_folder)
    entries = []
    with fs.open_output_stream(f"{data_folder}/{file_name}") as file:
        for docs in chain([first_block], blocks):
            entry = {
                "file": file_name,
                "offset": file.tell(),
                "size": file.write(_pack_block(docs, id_type, coder)),
                "start": docs["start"][0].as_py(),
                "n_tokens": docs["n_tokens"].sum().as_py(),
                "first_doc_id": docs["doc_id"][0].as_py(),
                "last_doc_id": docs["doc_id"][-1].as_py(),
            }
            entries.append(entry)
    schema = pa.schema(dict.fromkeys(entries[0], pa.int64()) | {"file": pa.string()})
    return pa.RecordBatch.from_pylist(entries, schema)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 2**20,
) -> None:
    """Tokenize every text, append ``end_id``, and write a new token folder.

    ``folder`` must be a shared mount or a URI supported by both Spark and ``pyarrow.fs``. A block
    ends with the document that reaches the next multiple of ``block_tokens``. A null or empty text
    is encoded as just ``end_id``. Rows are ordered by ``doc_id`` (nulls first), then by text hash.
    Duplicate rows are preserved, and other columns are not stored.
    """
    spark = docs.sparkSession
    target = HadoopPath(spark, folder)
    if target.exists():
        raise InvalidArgument(f"{folder} exists already")
    uri = target.uri
    vocab_size = (
        max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1
    )
    tokenized = _tokenize_in_order(docs, tokenizer_path, end_id, vocab_size)
    frequencies = normalize_frequencies(_count_ids(tokenized, vocab_size))
    frequency_table = pa.table({"id": np.arange(vocab_size), "frequency": frequencies})
    spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
        f"{uri}/frequencies.parquet"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for _, run in groupby(
            _group_into_blocks(batches, block_tokens), key=lambda block: block[0]
        ):
            yield _write_file(
                uri, (block for _, block in run), _id_type(vocab_size), coder
            )

    _add_global_offsets(tokenized).mapInArrow(
        write_partition, _INDEX_SCHEMA
    ).write.parquet(f"{uri}/index.parquet")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as a DataFrame of ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit
    integers. Blocks are distributed round-robin across tasks. A corrupt block fails the read.
    """
    uri = HadoopPath(spark, folder).uri
    frequency_table = (
        spark.read.schema(_FREQUENCIES_SCHEMA)
        .parquet(f"{uri}/frequencies.parquet")
        .toArrow()
    )
    frequencies = frequency_table.sort_by("id")["frequency"].to_numpy()

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, (fs, data_folder) = Coder(frequencies), _resolve_data_folder(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{data_folder}/{entry['file']}") as file:
                block = file.read_at(entry["size"], entry["offset"])
            yield _unpack_block(block, entry["start"], coder)

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{uri}/index.parquet")
    # Set the partition count explicitly: Spark would derive it from the index size, not the data.
    return index.repartition(shuffle_partitions(spark)).mapInArrow(
        decode_partition, _DOCUMENTS_SCHEMA
    )
