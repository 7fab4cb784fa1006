"""Deduplication of long passages with a sparse suffix array.

Only suffixes that start at a minimiser are indexed, about one in twenty. Sampling is content-based,
so every copy of a long enough passage yields the same suffixes. Spark partitions the array by the
suffixes' leading words, and each suffix includes the surrounding context a match could cover. Each
task sorts its partition, compares adjacent suffixes, and extends matches in both directions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ownershift.llm.arrays import Words
from ownershift.llm.minimisers import find_repeated_spans
from ownershift.llm.spans import remove_spans


class _SortedSuffixes(NamedTuple):
    """Each suffix's ``rank`` and the longest common prefix (LCP) array ``shared``.

    ``shared[r]`` is the number of leading words common to the suffixes ranked ``r`` and ``r - 1``.
    """

    rank: np.ndarray
    shared: np.ndarray

    def classes(self, depth: int) -> np.ndarray:
        """Return each suffix's equivalence class id, based on its first ``depth`` words."""
        return np.cumsum(self.shared < depth)[self.rank]


def _sort_suffixes(
    word_ids: np.ndarray, starts: np.ndarray, step: int, depth: int
) -> _SortedSuffixes:
    """Sort suffixes by their first ``depth`` words, read from each start in direction ``step``."""
    suffixes = word_ids[starts[:, None] + step * np.arange(depth)]
    order = np.argsort(suffixes.view(f"V{depth * word_ids.itemsize}").ravel())
    matches_previous = suffixes[order[1:]] == suffixes[order[:-1]]
    lcp = np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1)
    return _SortedSuffixes(np.argsort(order), np.concatenate([[0], lcp]))


def _add_sentinels(words: Words, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word ids with unique sentinels around each text, and each text's index shift."""
    positions = np.pad(words.bounds, padding, "edge")
    sentinels = -1 - np.arange(len(positions))
    return np.insert(words.ids(), positions, sentinels), padding + np.arange(
        1, len(words.bounds)
    )


def _extend_matches(
    words: Words, anchors: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find matches whose left and right extensions from an anchor total ``min_words`` words.

    The longest combined match need not be adjacent in either sort order. Grouping by equivalence
    class for every left/right split of the length finds all matches without enumerating pairs.
    """
    word_ids, shifts = _add_sentinels(words, min_words)
    forward = _sort_suffixes(word_ids, anchors + shifts, 1, min_words)
    backward = _sort_suffixes(word_ids, anchors + shifts - 1, -1, min_words)
    starts, is_first = [], []
    for left_length in range(min(backward.shared.max() + 1, min_words)):
        match_keys = backward.classes(left_length) << 32 | forward.classes(
            min_words - left_length
        )
        _, first_indices, group_ids, counts = np.unique(
            match_keys, return_index=True, return_inverse=True, return_counts=True
        )
        matched_indices = np.flatnonzero(counts[group_ids] > 1)
        starts.append(anchors[matched_indices] - left_length)
        is_first.append(first_indices[group_ids[matched_indices]] == matched_indices)
    return np.concatenate(starts), np.concatenate(is_first)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    keep_first: bool = True,
    minimiser_words: int = 8,
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that occurs more than once.

    With ``keep_first``, the leftmost occurrence in the smallest ``doc_id`` is kept, except where a
    later one overlaps it. Returns every row of ``docs`` with deduplicated ``text`` and the counts
    described in ``remove_spans``. Null, empty and short texts are unchanged. Identical rows count
    as one document, so they do not match each other.
    """
    spans = find_repeated_spans(docs, min_words, minimiser_words, _extend_matches)
    return remove_spans(docs, spans, keep_first)
