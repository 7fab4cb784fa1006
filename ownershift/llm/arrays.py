"""Executor-side helpers for corpus operators: batch slicing, tokenization and sliding windows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**20

# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def byte_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Split rows into slices whose total size, excluding the last row, is at most ``limit``."""
    slice_ids = lengths_to_offsets(sizes + 1)[:-1] // limit
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of ``text`` to bound task memory."""
    for batch in batches:
        for row_slice in split_by_size(byte_lengths(batch["text"]), target_bytes):
            yield batch[row_slice]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary())
    values = values.fill_null(b"") if values.null_count else values
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``values`` at ``offsets``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def as_bytes(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a string or binary array to ``bytes`` objects, treating nulls as empty."""
    return values.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def sliding_reduce(
    values: np.ndarray, window_size: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window by repeated doubling; the combined spans may overlap."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of unsigned ``values``, preserving their bit width."""
    bits = 8 * values.itemsize
    multiplier = values.dtype.type(GOLDEN_RATIO_64 >> (64 - bits) | 1)

    def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left ^ (left >> bits // 2)) * multiplier + right

    return sliding_reduce(values, window_size, mix) * multiplier


class Words:
    """Whitespace-tokenized texts as a flat word array; text ``i`` starts at ``bounds[i]``."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = byte_lengths(tokens.values) > 0
        self.values = tokens.values.filter(is_word)
        self.bounds = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]

    def ids(self) -> np.ndarray:
        """Return collision-free dictionary IDs for the words, valid only within this instance."""
        return self.values.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        encoded = self.values.dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, as_bytes(encoded.dictionary)), np.uint64
        )
        return vocab_hashes[encoded.indices.to_numpy()]

    def joined(self) -> tuple[bytes, np.ndarray]:
        """Return all words joined by single spaces, and the byte offset of each word."""
        word_list = pa.ListArray.from_arrays(
            [0, len(self.values)], self.values.cast(pa.binary())
        )
        return pc.binary_join(word_list, b" ")[0].as_py(), lengths_to_offsets(
            byte_lengths(self.values) + 1
        )

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of each window of ``window_size`` words within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - window_size + 1, 0)
        )

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map flat word indices to their text indices and positions within those texts."""
        text_indices = np.searchsorted(self.bounds, word_indices, "right") - 1
        return text_indices, word_indices - self.bounds[text_indices]
