"""Tokenize text with a ``tokenizers`` file, caching each distinct word's token ids per worker."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ownershift.llm.arrays import (
    as_bytes,
    to_binary_array,
    lengths_to_offsets,
    byte_lengths,
    flatten_bytes,
)

# Large enough that most words repeat within one call, and small enough to keep memory usage low.
TEXT_BYTES_PER_CALL = 2**22

_MAX_CACHED_WORDS = 800_000
_MAX_WORD_BYTES = 48

# Latin-1 letters, and a pattern for a word of those with an optional leading space or newline.
_LATIN = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
_PLAIN_WORD = re.compile(f"[ \n]?[{_LATIN}]+")

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_BEFORE_END_OF_SPACE = b"\xc2\x80\x81\x9a\xa0"


def _byte_lookup_table(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


class Encoder:
    """Caching tokenizer wrapper that produces identical token ids several times faster.

    A BPE tokenizer pre-tokenizes text into words and never merges across them, so texts can be
    split at guaranteed word boundaries and each part's ids cached. If the tokenizer does not split
    at all of those boundaries, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.record_batch(
            dict.fromkeys(("part", "ids"), pa.array([], pa.binary()))
        )
        self._cuts = self._certain_splits()
        if not self._splits_as_expected():
            self._cuts[:] = False
        self._spelling, self._merge = (
            self._learn_spelling(),
            self._tokenizer.model.tokenize,
        )

    def _certain_splits(self) -> np.ndarray:
        """Build a lookup table of the adjacent byte pairs that always form a word boundary."""
        is_letter, is_punctuation = (
            _byte_lookup_table(s.encode())
            for s in (string.ascii_letters, string.punctuation)
        )
        is_visible = _byte_lookup_table(bytes([*range(33, 127), *range(128, 256)]))
        is_space = _byte_lookup_table(b" \n")
        is_boundary = np.outer(is_letter, is_punctuation) | np.outer(
            is_visible, is_space
        )
        for token in self._tokenizer.get_added_tokens_decoder().values():
            content = np.frombuffer(token.content.encode(), np.uint8)
            is_boundary[content[:-1], content[1:]] = False
            is_boundary &= not (
                token.lstrip or token.rstrip or token.single_word or token.normalized
            )
        return is_boundary.ravel()

    def _split(self, text: str) -> list[str]:
        """Normalise and pre-tokenize a text into the words passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    def _splits_as_expected(self) -> bool:
        pairs = (
            a + b
            for a in f"aZ7é{string.punctuation}"
            for b in f" \n{string.punctuation}"
        )
        probe = "s".join(pairs)
        parts = as_bytes(self._parts(pa.array([probe]))[0])
        return self._split(probe) == [
            word for part in parts for word in self._split(part.decode())
        ]

    def _learn_spelling(self) -> dict[int, str] | None:
        """Build a translation table that reproduces ``_split`` for plain words, or None if unsafe.

        The table lets such words go directly to the tokenizer's model, in a third of the time.
        """
        char_map = {ord(letter): "".join(self._split(letter)) for letter in _LATIN}
        for space in " \n":
            char_map[ord(space)] = " ".join(self._split(f"{space}a")).removesuffix("a")
        probes = (space + _LATIN + _LATIN[::-1] for space in ("", " ", "\n"))
        is_consistent = all(
            self._split(probe) == probe.translate(char_map).split(" ")
            for probe in probes
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        has_conflict = any(
            _PLAIN_WORD.fullmatch(f"{token.content}a") for token in added_tokens
        )
        return char_map if is_consistent and not has_conflict else None

    def _parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at word boundaries and return the parts and each text's offsets into them."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        non_letter_indices = np.flatnonzero((data[1:] | 32) - ord("a") >= 26) + 1
        prev_bytes = data.take(non_letter_indices - 1)
        is_boundary[non_letter_indices] = self._cuts.take(
            prev_bytes.astype(np.uint16) << 8 | data.take(non_letter_indices)
        )
        after_non_ascii = non_letter_indices[prev_bytes >= 128]
        is_boundary[after_non_ascii] &= ~_byte_lookup_table(_BEFORE_END_OF_SPACE)[
            data[after_non_ascii - 2]
        ]
        is_boundary[text_offsets] = True
        part_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, part_offsets), np.searchsorted(
            part_offsets, text_offsets
        )

    def _tokenize_part(self, part: str) -> list[int]:
        if self._spelling and _PLAIN_WORD.fullmatch(part):
            words = part.translate(self._spelling).split(" ")
            return [token.id for word in words for token in self._merge(word)]
        return self._tokenizer.encode(part, add_special_tokens=False).ids

    def _tokenize(self, parts: pa.Array) -> pa.Array:
        ids, offsets = [], [0]
        for part in as_bytes(parts):
            ids += self._tokenize_part(part.decode(errors="replace"))
            offsets.append(len(ids))
        return to_binary_array(np.array(ids, "<u4"), np.array(offsets))

    def _ids_of(self, distinct_parts: pa.Array) -> pa.Array:
        # Build the hash table from the smaller side.
        match_indices = pc.index_in(self._known["part"], distinct_parts)
        cached_ids = self._known["ids"].filter(match_indices.is_valid())
        hit_indices = match_indices.drop_null()
        miss_indices = np.delete(np.arange(len(distinct_parts)), hit_indices.to_numpy())
        new_parts = distinct_parts.take(miss_indices)
        new_entries = pa.record_batch(
            {"part": new_parts, "ids": self._tokenize(new_parts)}
        )
        is_cacheable = byte_lengths(new_parts) <= _MAX_WORD_BYTES
        self._known = pa.concat_batches([self._known, new_entries.filter(is_cacheable)])
        if len(self._known) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            self._known = self._known[: _MAX_CACHED_WORDS * 3 // 4]
        return pa.concat_arrays([cached_ids, new_entries["ids"]]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        parts, text_offsets = self._parts(texts)
        dict_encoded = parts.dictionary_encode()
        data, byte_offsets = flatten_bytes(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        ids = data.view("<u4")
        token_offsets = byte_offsets[text_offsets] // 4
        return np.insert(ids, token_offsets[1:], end_id), lengths_to_offsets(
            np.diff(token_offsets) + 1
        )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a function that gets the current worker's ``Encoder``.

    Executors do not need access to the tokenizer file.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder
