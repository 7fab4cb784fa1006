"""Co-locate identical word windows across a corpus by partitioning on their minimisers.

A window's minimiser is its word n-gram with the smallest hash. Identical windows share a minimiser,
as do most adjacent windows. Adjacent windows that share one form a super-k-mer, which is shuffled
to the minimiser's bucket as a single compressed string. Each word is therefore shuffled about three
times instead of once per window.

Two measures keep bucket size from growing with the corpus. A task emits, and a bucket retains, only
two copies of a super-k-mer, since any further copy is a known repeat. Windows with a hot minimiser
are shuffled individually, each bucketed by its own hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, field, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownershift.distributed.sizes import hot_key_rows
from ownershift.errors import InvalidArgument
from ownershift.llm.arrays import (
    Words,
    as_bytes,
    rolling_hashes,
    sliding_reduce,
    slice_text_batches,
)
from ownershift.llm.documents import DOC_KEY_COLUMNS, document_key
from ownershift.sources.scratch import stage

_PROBE_HITS_PER_HOT_MINIMISER = 100
_MAX_HOT_MINIMISERS = 1_000_000
_MAX_REMEMBERED = 50_000
_CODEBOOK_BYTES = 2**16
_CODEBOOK_EXAMPLES = 4000

_SHIPPED = "bucket long, doc long, variant long, start int, length int, anchor int, packed binary"
_SPANS = "doc long, variant long, start int, end int, is_first boolean"

# Takes the super-k-mers of complete buckets in corpus order, the word index of each one's
# minimiser, and the window length. Returns the start index of every repeated window and whether it
# is the first occurrence.
Matcher = Callable[[Words, np.ndarray, int], tuple[np.ndarray, np.ndarray]]


class SuperKmers(NamedTuple):
    """The bucket, first word index, word count and minimiser offset of each super-k-mer."""

    bucket: np.ndarray
    first: np.ndarray
    length: np.ndarray
    anchor: np.ndarray

    def texts(self, words: Words) -> Iterator[bytes]:
        joined, offsets = words.joined()
        starts = offsets[self.first].tolist()
        ends = (offsets[self.first + self.length] - 1).tolist()
        return (joined[start:end] for start, end in zip(starts, ends))


@dataclass(frozen=True)
class _EncodingScheme:
    """Shared splitting and compression settings. ``hot`` and ``codebook`` affect only performance."""

    window: int
    minimiser_words: int
    hot: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    codebook: bytes = b""

    def super_kmers(self, words: Words) -> SuperKmers:
        hashes = words.hashes()
        starts = words.window_starts(self.window)
        ngram_hashes = rolling_hashes(hashes, self.minimiser_words)
        # Store the position in the low 32 bits so that the leftmost hash wins a tie.
        sort_keys = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        min_keys = sliding_reduce(
            sort_keys, self.window - self.minimiser_words + 1, np.minimum
        )
        anchors = (min_keys[starts] & 0xFFFFFFFF).astype(np.int64)
        buckets = ngram_hashes[anchors].view(np.int64)
        is_run_start = np.diff(anchors, prepend=-1) != 0
        if len(self.hot):
            minimisers = buckets[is_run_start]
            is_hot = (
                self.hot.take(np.searchsorted(self.hot, minimisers), mode="clip")
                == minimisers
            )
            is_hot_window = is_hot[np.cumsum(is_run_start) - 1]
            buckets[is_hot_window] = rolling_hashes(hashes, self.window)[
                starts[is_hot_window]
            ].view(np.int64)
            anchors[is_hot_window] = starts[is_hot_window]
            is_run_start |= is_hot_window
        run_starts = np.flatnonzero(is_run_start)
        lengths = np.diff(run_starts, append=len(starts)) + self.window - 1
        return SuperKmers(
            buckets[run_starts],
            starts[run_starts],
            lengths,
            anchors[run_starts] - starts[run_starts],
        )

    def packer(self) -> Callable[[bytes], bytes]:
        codebook = zstandard.ZstdCompressionDict(self.codebook)
        return zstandard.ZstdCompressor(
            dict_data=codebook, write_dict_id=False
        ).compress

    def unpacker(self) -> Callable[[bytes], bytes]:
        return zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.codebook)
        ).decompress


def _tune_scheme(scheme: _EncodingScheme, docs: DataFrame) -> _EncodingScheme:
    """Detect hot minimisers and train a zstd dictionary on a sample. Both are capped in size."""

    def extract_super_kmers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words(batch["text"])
            super_kmers = scheme.super_kmers(words)
            texts = pa.array(super_kmers.texts(words), pa.binary())
            yield pa.record_batch({"bucket": super_kmers.bucket, "text": texts})

    hot_threshold = hot_key_rows(docs.sparkSession)
    fraction = min(1.0, _PROBE_HITS_PER_HOT_MINIMISER / hot_threshold)
    sample = docs.select("text").sample(fraction, seed=0)
    sampled_kmers = stage(
        sample.mapInArrow(extract_super_kmers, "bucket long, text binary")
    )
    frequent = (
        sampled_kmers.groupBy("bucket")
        .count()
        .where(F.col("count") > hot_threshold * fraction)
    )
    hot_minimisers = (
        frequent.orderBy(F.desc("count")).limit(_MAX_HOT_MINIMISERS).toArrow()["bucket"]
    )
    examples = [
        row.text for row in sampled_kmers.select("text").take(_CODEBOOK_EXAMPLES)
    ]
    try:
        codebook = zstandard.train_dictionary(
            _CODEBOOK_BYTES, examples, k=200, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few training examples, so the corpus is small enough to shuffle without a dictionary.
        codebook = b""
    return replace(scheme, hot=np.sort(hot_minimisers.to_numpy()), codebook=codebook)


class _SuperKmerEmitter:
    """Converts a task's sorted documents into super-k-mer rows to shuffle by bucket."""

    def __init__(self, scheme: _EncodingScheme):
        self._scheme = scheme
        self._pack = scheme.packer()
        self._copies_sent: dict[bytes, int] = {}
        self._last_key: tuple[int, int] | None = None

    def _without_repeated_rows(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = [
            self._last_key,
            *zip(*(batch[name].to_pylist() for name in DOC_KEY_COLUMNS)),
        ]
        self._last_key = keys[-1]
        return batch.filter([prev_key != key for prev_key, key in pairwise(keys)])

    def _packed_unless_known(self, text: bytes) -> bytes | None:
        if len(self._copies_sent) >= _MAX_REMEMBERED:
            repeated = [entry for entry in self._copies_sent.items() if entry[1] > 1]
            self._copies_sent = dict(repeated[-_MAX_REMEMBERED // 2 :])
        copies = self._copies_sent.get(text, 0)
        if copies > 1:
            return None
        self._copies_sent[text] = copies + 1
        return self._pack(text)

    def rows(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return a row per super-k-mer. A run of known repeats is one row with null ``packed``."""
        batch = self._without_repeated_rows(batch)
        words = Words(batch["text"])
        super_kmers = self._scheme.super_kmers(words)
        row_idx, start = words.locate(super_kmers.first)
        doc, variant = (batch[name].to_numpy()[row_idx] for name in DOC_KEY_COLUMNS)
        packed = pa.array(
            map(self._packed_unless_known, super_kmers.texts(words)), pa.binary()
        )

        is_repeat = packed.is_null().to_numpy(zero_copy_only=False)
        continues_run = is_repeat & np.roll(is_repeat, 1) & (start > 0)
        run_starts = np.flatnonzero(~continues_run)
        ends = np.maximum.reduceat(start + super_kmers.length, run_starts)
        columns = {
            "bucket": np.where(is_repeat, doc + variant, super_kmers.bucket)[
                run_starts
            ],
            "doc": doc[run_starts],
            "variant": variant[run_starts],
            "start": start[run_starts].astype(np.int32),
            "length": (ends - start[run_starts]).astype(np.int32),
            "anchor": super_kmers.anchor[run_starts].astype(np.int32),
            "packed": packed.take(run_starts),
        }
        return pa.record_batch(columns)


def _split_repeats_and_candidates(
    rows: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split sorted rows into known repeats and candidate super-k-mers deduplicated by position."""
    repeats = rows.filter(rows["packed"].is_null())
    rows = rows.filter(rows["packed"].is_valid())
    is_new_key = np.arange(len(rows)) == 0
    for name in ("bucket", *DOC_KEY_COLUMNS, "start"):
        is_new_key[1:] |= np.diff(rows[name].to_numpy()) != 0
    return repeats, rows.filter(is_new_key)


def _prune_duplicate_candidates(
    rows: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Like ``_split_repeats_and_candidates``, but treat copies after the second as known repeats."""
    repeats, rows = _split_repeats_and_candidates(rows)
    text_ids = rows["packed"].dictionary_encode().indices.to_numpy()
    order = np.argsort(text_ids, kind="stable")
    is_redundant = np.zeros(len(rows), bool)
    is_redundant[order[2:]] = text_ids[order[2:]] == text_ids[order[:-2]]
    redundant = rows.filter(is_redundant).drop_columns("packed")
    null_texts = pa.nulls(len(redundant), rows["packed"].type)
    repeats = pa.concat_batches(
        [repeats, redundant.append_column("packed", null_texts)]
    )
    return repeats, rows.filter(~is_redundant)


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that a bucket's super-k-mers are never split across batches.

    A bucket that fills a batch is pruned incrementally, however many tasks contributed to it.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        if last_bucket_start:
            yield pa.concat_batches([*buffered, batch[:last_bucket_start]])
            buffered = [batch[last_bucket_start:]]
        else:
            repeats, candidates = _prune_duplicate_candidates(
                pa.concat_batches([*buffered, batch])
            )
            yield repeats
            buffered = [candidates]
    if buffered:
        yield pa.concat_batches(buffered)


def _drop_singleton_buckets(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Drop buckets that contain only one super-k-mer. ``rows`` must be sorted by bucket."""
    _, sizes = np.unique(rows["bucket"].to_numpy(), return_counts=True)
    return rows.filter(np.repeat(sizes > 1, sizes))


def _build_spans(
    rows: pa.RecordBatch,
    offset: np.ndarray | int,
    length: np.ndarray,
    is_first: np.ndarray,
) -> pa.RecordBatch:
    start = (rows["start"].to_numpy() + offset).astype(np.int32)
    span_columns = {
        "start": start,
        "end": (start + length).astype(np.int32),
        "is_first": is_first,
    }
    return pa.record_batch(
        {name: rows[name] for name in DOC_KEY_COLUMNS} | span_columns
    )


def _match_buckets(
    batches: Iterator[pa.RecordBatch], scheme: _EncodingScheme, match: Matcher
) -> Iterator[pa.RecordBatch]:
    decompress = scheme.unpacker()
    for rows in _align_batches_to_buckets(batches):
        repeats, rows = _split_repeats_and_candidates(rows)
        yield _build_spans(
            repeats, 0, repeats["length"].to_numpy(), np.zeros(len(repeats), bool)
        )

        rows = _drop_singleton_buckets(rows)
        if not len(rows):
            continue
        texts = pa.array(map(decompress, as_bytes(rows["packed"])), pa.binary())
        words = Words(texts.view(pa.string()))
        anchors = words.bounds[:-1] + rows["anchor"].to_numpy()
        starts, is_first = match(words, anchors, scheme.window)
        order = np.argsort(starts)
        starts, is_first = starts[order], is_first[order]
        row_idx, offset = words.locate(starts)
        is_run_start = (
            (np.diff(starts, prepend=-2) != 1)
            | (offset == 0)
            | np.diff(is_first, prepend=False)
        )
        run_starts = np.flatnonzero(is_run_start)
        length = np.diff(run_starts, append=len(starts)) + scheme.window - 1
        yield _build_spans(
            rows.take(row_idx[run_starts]),
            offset[run_starts],
            length,
            is_first[run_starts],
        )


def find_repeated_spans(
    docs: DataFrame, window: int, minimiser_words: int, match: Matcher
) -> DataFrame:
    """Return the spans of consecutive windows that ``match`` reports as repeated.

    The output has ``DOC_KEY_COLUMNS``, ``start``, ``end`` and ``is_first``. Positions are
    zero-based word offsets, and spans within a document may overlap.
    """
    if window < 1 or minimiser_words < 1:
        raise InvalidArgument("a window and its minimiser need at least one word")
    scheme = _tune_scheme(_EncodingScheme(window, min(minimiser_words, window)), docs)
    settings = docs.sparkSession.sparkContext.broadcast(asdict(scheme))

    def emit_super_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _SuperKmerEmitter(_EncodingScheme(**settings.value)).rows,
            slice_text_batches(batches),
        )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _match_buckets(batches, _EncodingScheme(**settings.value), match)

    # Sort so that each task emits the earliest copies and task retries are deterministic.
    texts = docs.select(*document_key(), "text").sortWithinPartitions(*DOC_KEY_COLUMNS)
    buckets = texts.mapInArrow(emit_super_kmers, _SHIPPED).repartition("bucket")
    return buckets.sortWithinPartitions("bucket", *DOC_KEY_COLUMNS, "start").mapInArrow(
        match_partition, _SPANS
    )
